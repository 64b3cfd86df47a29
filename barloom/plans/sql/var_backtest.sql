WITH tested AS (
    SELECT ticker, daily_return, list_sort(list(daily_return) OVER earlier)[4] AS bound
    FROM ({{daily_candles}})
    WINDOW earlier AS (PARTITION BY ticker ORDER BY trade_day ROWS BETWEEN 61 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 61
)
SELECT
    ticker, count(*) AS days_tested, count(*) FILTER (daily_return < bound) AS breaches,
    breaches / days_tested AS breach_rate, avg(bound - daily_return) FILTER (daily_return < bound) AS mean_excess
FROM tested
GROUP BY ticker
