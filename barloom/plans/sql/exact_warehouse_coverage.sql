SELECT
    span, count(*) AS facts, count(DISTINCT ticker_symbol) AS tickers,
    count(DISTINCT (ticker_symbol, full_date)) AS ticker_days
FROM (
    SELECT *, unnest([strftime(full_date, '%Y-%m'), strftime(full_date, '%Y'), 'all']) AS span
    FROM ({{dated_facts}})
)
GROUP BY span
