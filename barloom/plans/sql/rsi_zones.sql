SELECT
    record_id, ticker, bar_time, rsi_14,
    CASE WHEN rsi_14 >= 70 THEN 'overbought' WHEN rsi_14 > 30 THEN 'neutral' WHEN rsi_14 <= 30 THEN 'oversold' END
        AS zone
FROM ({{feed_indicators}})
