SELECT record_id, ticker, bar_time, volatility_7, volatility_30, volatility_7 * 100 AS volatility_pct
FROM ({{feed_indicators}})
