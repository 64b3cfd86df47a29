SELECT fact_id, 'ticker' AS dimension, ticker_key AS missing_key
FROM fact_stock_prices ANTI JOIN dim_ticker USING (ticker_key)
UNION ALL
SELECT fact_id, 'date', date_key FROM fact_stock_prices ANTI JOIN dim_date USING (date_key)
UNION ALL
SELECT fact_id, 'time', time_key FROM fact_stock_prices ANTI JOIN dim_time USING (time_key)
