SELECT record_id, ticker, bar_time, ma_7, ma_30, price_change_pct, price_vs_ma7, price_vs_ma30
FROM ({{feed_indicators}})
