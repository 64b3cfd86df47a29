-- The stored facts whose ticker and date keys match.
SELECT fact.*, ticker_symbol, sector, full_date
FROM fact_stock_prices AS fact JOIN dim_ticker USING (ticker_key) JOIN dim_date USING (date_key)
