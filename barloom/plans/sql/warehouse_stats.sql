-- Leaves out last_updated, the time of the run.
SELECT
    (SELECT count(*) FROM fact_stock_prices) AS total_price_records,
    (SELECT count(*) FROM dim_ticker WHERE is_current) AS active_tickers,
    (SELECT count(*) FROM dim_date) AS date_range
