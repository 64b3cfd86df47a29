WITH bars AS ({{feed_batch}})
SELECT
    record_id, ticker, bar_time, daily_return, metrics.* EXCLUDE (batch, record_id),
    if(daily_return >= 0, 'positive', 'negative') AS return_sign
FROM bars JOIN ({{per_bar_metrics}}) AS metrics USING (record_id)
