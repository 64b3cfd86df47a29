-- Leaves out time_key: which new slot gets which key is arbitrary.
WITH slots AS (
    SELECT period_code, hour_of_day, minute_of_hour, false AS is_new FROM dim_time
    UNION ALL
    SELECT period_code, 16, 0, true FROM ({{request_tickers}})
    UNION ALL
    SELECT '1d', hour(bar_time)::INT, minute(bar_time)::INT, true
    FROM ({{clean_bars}})
    WHERE bar_time::TIME > TIME '00:00'
)
SELECT
    period_code, hour_of_day, minute_of_hour,
    CASE
        WHEN (hour_of_day, minute_of_hour) < (9, 30) THEN 'pre_market'
        WHEN hour_of_day < 17 THEN 'regular'
        ELSE 'after_hours'
    END AS trading_session,
    bool_and(is_new) AS is_new
FROM slots
GROUP BY period_code, hour_of_day, minute_of_hour
