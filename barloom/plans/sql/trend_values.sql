-- The least-squares line of each ticker and batch in `bars`, at every bar.
WITH timed AS (
    SELECT *, epoch(bar_time - min(bar_time) OVER (PARTITION BY batch, ticker)) / 86400 AS x FROM bars
),
lines AS (
    SELECT batch, ticker, regr_slope(close_price, x) AS slope_per_day, regr_intercept(close_price, x) AS origin
    FROM timed
    GROUP BY batch, ticker
    HAVING count(*) > 2 AND max(x) > 0
)
SELECT batch, record_id, origin + slope_per_day * x AS trend_close, slope_per_day
FROM timed LEFT JOIN lines USING (batch, ticker)
