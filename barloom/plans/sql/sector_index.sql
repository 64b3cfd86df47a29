WITH days AS (
    SELECT sector, trade_day, count(*) AS members, weighted_avg(daily_return, market_cap) AS sector_return
    FROM ({{daily_candles}})
    WHERE market_cap > 0 AND sector NOT IN ('', 'Unknown')
    GROUP BY sector, trade_day
)
SELECT *, 100 * product(1 + sector_return / 100) OVER (PARTITION BY sector ORDER BY trade_day) AS index_level
FROM days
