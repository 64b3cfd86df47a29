WITH compared AS (
    SELECT
        *,
        lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_day) AS previous,
        max(high_price) OVER year_before AS year_high,
        min(low_price) OVER year_before AS year_low
    FROM ({{daily_candles}})
    WINDOW year_before AS (
        PARTITION BY ticker ORDER BY trade_day
        RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
),
days AS (
    SELECT
        trade_day, count(*) AS tickers,
        count(*) FILTER (close_price > previous) AS advancers,
        count(*) FILTER (close_price < previous) AS decliners,
        count(*) FILTER (close_price = previous) AS unchanged,
        count(*) FILTER (high_price > year_high) AS new_highs,
        count(*) FILTER (low_price < year_low) AS new_lows
    FROM compared
    GROUP BY trade_day
)
SELECT *, (sum(advancers - decliners) OVER (ORDER BY trade_day))::BIGINT AS advance_decline_line FROM days
