WITH last_days AS (SELECT ticker_symbol AS symbol, max(full_date) AS stored_until FROM ({{dated_facts}}) GROUP BY ALL),
behind AS (
    SELECT
        symbol, stored_until, min(trade_date) AS first_missing, max(trade_date) AS last_missing,
        count(DISTINCT trade_date) AS missing_days
    FROM ({{valid_quotes}}) JOIN last_days USING (symbol)
    WHERE trade_date > stored_until
    GROUP BY symbol, stored_until
)
SELECT
    behind.*,
    arg_min(period_code, list_position(['1d', '5d', '1mo', '3mo', '6mo', '1y', '5y'], period_code)) AS period_code
FROM behind
LEFT JOIN ({{period_windows}}) AS periods ON periods.symbol = behind.symbol AND first_date <= first_missing
GROUP BY ALL
