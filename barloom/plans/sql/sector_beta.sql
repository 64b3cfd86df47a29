WITH members AS (SELECT * FROM ({{daily_candles}}) WHERE sector NOT IN ('', 'Unknown')),
paired AS (
    SELECT own.ticker, sector, own.daily_return AS y, avg(round(peer.daily_return * 10000)) / 10000 AS x
    FROM members AS own JOIN members AS peer USING (sector, trade_day)
    WHERE peer.ticker <> own.ticker
    GROUP BY own.ticker, sector, trade_day, y
)
SELECT
    ticker, sector, count(*) AS days,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS alpha,
    if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM paired
GROUP BY ticker, sector
HAVING count(*) >= 30
