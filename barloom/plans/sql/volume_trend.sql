SELECT record_id, ticker, bar_time, volume, volume_ma_7, volume_trend, volume_direction
FROM ({{feed_indicators}})
