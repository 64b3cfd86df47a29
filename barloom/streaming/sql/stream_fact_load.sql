SELECT
    ticker AS ticker_symbol, bar_time::DATE AS trade_day, record_id, COLUMNS('_price$')::DECIMAL(12, 4), volume,
    nullif(daily_return, 0) AS daily_return
FROM (SELECT * FROM ({{feed_batch}}) WHERE high_price < 100000000 AND daily_return < 10000)
QUALIFY record_id = min(record_id) OVER (PARTITION BY ticker, trade_day)
