WITH RECURSIVE pairs AS MATERIALIZED ({{watchlist_correlations}}),
edges AS (
    SELECT ticker_a AS ticker, ticker_b AS other, correlation >= 0.6 AS linked FROM pairs
    UNION ALL
    SELECT ticker_b, ticker_a, correlation >= 0.6 FROM pairs
),
reachable AS (
    SELECT ticker, ticker AS member FROM edges
    UNION
    SELECT reachable.ticker, other FROM reachable JOIN edges ON edges.ticker = member AND linked
)
SELECT ticker, min(member) AS group_ticker, count(*) AS group_size, links
FROM reachable JOIN (SELECT ticker, count(*) FILTER (linked) AS links FROM edges GROUP BY ticker) USING (ticker)
GROUP BY ticker, links
