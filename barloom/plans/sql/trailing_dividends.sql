WITH quotes AS (
    SELECT DISTINCT ON (symbol, trade_date) *, max(trade_date) OVER (PARTITION BY symbol) AS last_date
    FROM vendor_history
    WHERE isfinite(close_price) AND close_price > 0
    ORDER BY symbol, trade_date, quote_id DESC
),
paying AS (
    SELECT
        *,
        if(isfinite(dividends) AND dividends > 0 AND trade_date > last_date - INTERVAL 12 MONTHS, dividends, NULL)
            AS payment
    FROM quotes
)
SELECT
    symbol, last_date, arg_max(close_price, trade_date) AS last_close, count(payment) AS payments,
    coalesce(sum(payment), 0) AS paid, paid / last_close * 100 AS yield_pct, first(dividend_rate) AS stated_rate
FROM paying LEFT JOIN ({{extract_company_info}}) ON ticker = symbol
GROUP BY symbol, last_date
