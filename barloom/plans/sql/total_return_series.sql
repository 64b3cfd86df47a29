WITH closes AS (
    SELECT DISTINCT ON (symbol, trade_date)
        symbol, trade_date, close_price, if(isfinite(dividends) AND dividends > 0, dividends, 0) AS dividend
    FROM vendor_history
    WHERE isfinite(close_price) AND close_price > 0
    ORDER BY symbol, trade_date, quote_id DESC
),
grown AS (
    SELECT *, product((close_price + dividend) / close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS held
    FROM closes
)
SELECT
    * EXCLUDE (held), if(isfinite(held), held, NULL) AS shares,
    if(isfinite(held * close_price), held * close_price, NULL) AS holding_value
FROM grown
