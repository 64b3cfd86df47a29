WITH bars AS ({{feed_batch}}), windows AS ({{default_windows}})
SELECT * FROM bars JOIN ({{rolling_metrics}}) USING (batch, record_id)
