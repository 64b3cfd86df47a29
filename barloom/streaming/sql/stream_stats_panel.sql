WITH bars AS ({{feed_batch}})
SELECT * EXCLUDE (batch) FROM ({{batch_statistics}})
