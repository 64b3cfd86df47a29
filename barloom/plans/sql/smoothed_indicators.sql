WITH RECURSIVE moves AS MATERIALIZED (
    SELECT
        record_id, ticker, bar_time, close_price,
        row_number() OVER series AS bar_no,
        greatest(close_price - lag(close_price) OVER series, 0) AS up,
        greatest(lag(close_price) OVER series - close_price, 0) AS down
    FROM ({{clean_bars}})
    WINDOW series AS (PARTITION BY ticker ORDER BY bar_time, record_id)
),
walk AS (
    SELECT record_id, ticker, bar_time, bar_no, close_price AS ema_7, close_price AS ema_30, up AS g, down AS l
    FROM moves
    WHERE bar_no = 1
    UNION ALL
    SELECT
        bar.record_id, bar.ticker, bar.bar_time, bar.bar_no,
        ema_7 + 2 / 8 * (close_price - ema_7),
        ema_30 + 2 / 31 * (close_price - ema_30),
        if(bar.bar_no <= 14, g + up / 14, (13 * g + up) / 14),
        if(bar.bar_no <= 14, l + down / 14, (13 * l + down) / 14)
    FROM walk JOIN moves AS bar ON bar.ticker = walk.ticker AND bar.bar_no = walk.bar_no + 1
)
SELECT
    record_id, ticker, bar_time, ema_7, ema_30,
    if(bar_no >= 14 AND g + l >= 1e-12, 100 * g / (g + l), NULL) AS smoothed_rsi
FROM walk
