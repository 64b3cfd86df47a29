SELECT
    symbol, period_code, min(trade_date) AS first_date, max(trade_date) AS last_date,
    count(DISTINCT trade_date) AS days, count(*) AS quotes
FROM ({{period_quotes}})
GROUP BY symbol, period_code
