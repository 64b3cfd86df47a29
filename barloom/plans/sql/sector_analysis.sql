WITH bars AS ({{feed_batch}})
SELECT record_id, ticker, sector, industry, metrics.* EXCLUDE (batch, record_id)
FROM bars JOIN ({{peer_metrics}}) AS metrics USING (record_id)
