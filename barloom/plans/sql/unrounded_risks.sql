-- The risk measures of each ticker and batch in `bars`.
WITH centred AS (
    SELECT *, daily_return / 100 AS r, r - avg(r) OVER (PARTITION BY batch, ticker) AS d FROM ({{drawdowns}})
),
moments AS (
    SELECT
        batch, ticker, count(*) AS n, min(r) = max(r) AS flat, min(drawdown) AS deepest, avg(r) AS mean,
        avg(d ^ 2) AS m2, avg(d ^ 3) AS m3, avg(d ^ 4) AS m4, quantile_cont(r, 0.05) AS tail
    FROM centred
    GROUP BY batch, ticker
)
SELECT
    batch, ticker, n,
    if(n < 5, NULL, deepest) AS max_drawdown,
    if(n < 5, NULL, if(flat, 0, mean / sqrt(m2 * n / (n - 1)) * sqrt(252))) AS sharpe_ratio,
    if(n < 5, NULL, tail) AS value_at_risk_5,
    if(n < 5, NULL, if(flat, 0, m3 / m2 ^ 1.5 * sqrt(n * (n - 1)) / (n - 2))) AS return_skewness,
    if(n < 5, NULL, if(flat, 0, ((n + 1) * (m4 / m2 ^ 2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))))
        AS return_kurtosis
FROM moments
