SELECT DISTINCT ON (ticker_symbol, trade_day) * EXCLUDE (batch, record_id, bar_time)
FROM (WITH bars AS ({{feed_batch}}) SELECT * FROM ({{fitting_facts}}))
ORDER BY ticker_symbol, trade_day, bar_time, record_id
