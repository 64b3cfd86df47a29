WITH newest AS (
    SELECT *, (row_number() OVER (PARTITION BY ticker_symbol ORDER BY date_key DESC, fact_id))::INT AS recency
    FROM fact_stock_prices
    JOIN (SELECT ticker_symbol, min(ticker_key) AS ticker_key FROM dim_ticker WHERE is_current GROUP BY ALL)
        USING (ticker_key)
    QUALIFY recency <= 100
)
SELECT
    ticker_symbol, recency, fact_id, date_key, nullif(COLUMNS('_price$'), 0), volume,
    count(*) OVER (PARTITION BY ticker_symbol) AS total_records
FROM newest
