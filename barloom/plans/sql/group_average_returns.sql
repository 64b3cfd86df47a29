WITH feed AS ({{feed_batch}})
SELECT
    group_kind, label, count(*) AS bars, count(DISTINCT ticker) AS tickers,
    round_even(avg(daily_return) * 10000, 0) / 10000 AS avg_return,
    round_even(avg(trailing_pe) FILTER (trailing_pe <> 0) * 10000, 0) / 10000 AS avg_trailing_pe
FROM (
    SELECT 'sector' AS group_kind, sector AS label, * FROM feed
    UNION ALL
    SELECT 'industry', industry, * FROM feed
)
WHERE label IS DISTINCT FROM 'Unknown'
GROUP BY group_kind, label
