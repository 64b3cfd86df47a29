-- Each row of `priced` with its return.
SELECT * REPLACE (if(isfinite(daily_return), daily_return, 0) AS daily_return)
FROM (
    SELECT *, floor((close_price - open_price) / nullif(open_price, 0) * 100 * 10000 + 0.5) / 10000 AS daily_return
    FROM priced
)
