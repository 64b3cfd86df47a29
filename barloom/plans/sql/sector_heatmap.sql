WITH latest AS (
    SELECT DISTINCT ON (ticker) * FROM ({{feed_batch}}) ORDER BY ticker, bar_time DESC, record_id DESC
)
SELECT sector, count(*) AS tickers, avg(daily_return) AS avg_return, least(5, greatest(-5, avg_return)) AS heat
FROM latest
WHERE sector IS DISTINCT FROM 'Unknown'
GROUP BY sector
