SELECT
    (row_number() OVER (ORDER BY requests DESC, ticker, period_code))::INT AS place, *
FROM (
    SELECT upper(ticker) AS ticker, period_code, count(DISTINCT request_id) AS requests
    FROM ({{request_tickers}})
    GROUP BY ALL
)
QUALIFY place <= 20
