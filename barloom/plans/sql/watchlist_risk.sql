WITH held AS (
    SELECT DISTINCT ON (request_id, ticker, trade_date) *
    FROM ({{valid_quotes}}) JOIN (SELECT request_id, quote_id FROM ({{requested_quotes}})) USING (quote_id)
    ORDER BY request_id, ticker, trade_date, quote_id DESC
),
bars AS (
    SELECT request_id AS batch, '' AS ticker, bar_time, 0 AS record_id, avg(daily_return) AS daily_return
    FROM held
    GROUP BY request_id, bar_time
)
SELECT request_id, tickers, n AS days, total_return, max_drawdown, sharpe_ratio, value_at_risk_5
FROM ({{unrounded_risks}})
JOIN (SELECT batch, product(1 + daily_return / 100) - 1 AS total_return FROM bars GROUP BY batch) USING (batch)
JOIN (SELECT request_id, count(DISTINCT ticker) AS tickers FROM held GROUP BY request_id) ON request_id = batch
