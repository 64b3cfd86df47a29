SELECT record_id, ticker, bar_time, if(ma_7 > ma_30, 'up', 'down') AS direction, ma_7, ma_30
FROM ({{moving_averages}})
WHERE ma_7 <> ma_30
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY bar_time, record_id)
