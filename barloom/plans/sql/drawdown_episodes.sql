WITH days AS (
    SELECT
        *,
        row_number() OVER by_day AS day_no,
        close_price < max(close_price) OVER by_day AS under_water
    FROM ({{daily_candles}})
    WINDOW by_day AS (PARTITION BY ticker ORDER BY trade_day)
),
runs AS (
    SELECT
        ticker, min(day_no) AS first_no, max(day_no) AS last_no, min(close_price) AS trough,
        first(trade_day ORDER BY close_price, trade_day) AS trough_day
    FROM (
        SELECT *, day_no - row_number() OVER (PARTITION BY ticker ORDER BY day_no) AS island
        FROM days
        WHERE under_water
    )
    GROUP BY ticker, island
)
SELECT
    runs.ticker, peak.trade_day AS peak_day, trough_day, recovery.trade_day AS recovery_day,
    (trough - peak.close_price) / peak.close_price AS depth, last_no - first_no + 1 AS days_under
FROM runs
JOIN days AS peak ON peak.ticker = runs.ticker AND peak.day_no = first_no - 1
LEFT JOIN days AS recovery ON recovery.ticker = runs.ticker AND recovery.day_no = last_no + 1
