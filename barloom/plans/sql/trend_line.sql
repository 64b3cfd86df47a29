WITH bars AS ({{feed_batch}})
SELECT record_id, ticker, bar_time, trend_close, slope_per_day FROM bars JOIN ({{trend_values}}) USING (record_id)
