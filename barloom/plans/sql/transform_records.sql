-- Leaves out transformation_timestamp, the time of the run.
WITH bars AS ({{feed_batch}}), windows AS ({{default_windows}})
SELECT * EXCLUDE (batch), '2.0.0' AS transformation_version FROM ({{all_metrics}})
