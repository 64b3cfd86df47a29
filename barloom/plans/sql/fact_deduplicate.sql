SELECT
    ticker_key, date_key, time_key, fact_id, open_price, high_price, low_price, close_price, volume,
    make_timestamp(epoch_us(created_at)) AS created_at,
    count(*) OVER (PARTITION BY ticker_key, date_key, time_key) - 1 AS copies_removed
FROM fact_stock_prices
QUALIFY row_number() OVER (PARTITION BY ticker_key, date_key, time_key ORDER BY created_at, fact_id) = 1
