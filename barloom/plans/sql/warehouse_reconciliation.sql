WITH vendor AS (
    SELECT
        ticker AS symbol, trade_date,
        arg_max([open_price, high_price, low_price, close_price, volume]::DECIMAL(30, 4)[], quote_id) AS quoted
    FROM ({{valid_quotes}})
    WHERE trade_date IN (SELECT full_date FROM dim_date)
    GROUP BY ticker, trade_date
),
warehouse AS (
    SELECT
        ticker_symbol AS symbol, full_date AS trade_date,
        arg_min([open_price, high_price, low_price, close_price, volume]::DECIMAL(30, 4)[], fact_id) AS stored
    FROM ({{dated_facts}})
    GROUP BY ALL
)
SELECT
    symbol,
    count(*) FILTER (quoted = stored) AS matching_days,
    count(*) FILTER (quoted <> stored) AS differing_days,
    count(*) FILTER (stored IS NULL) AS vendor_only_days,
    count(*) FILTER (quoted IS NULL) AS stored_only_days
FROM vendor FULL JOIN warehouse USING (symbol, trade_date)
GROUP BY symbol
