SELECT
    period_code, (3 - grouping(sector) - grouping(year) - grouping(quarter))::INT AS depth, sector, year, quarter,
    count(*) AS facts, count(DISTINCT ticker_symbol) AS tickers, sum(volume)::BIGINT AS total_volume,
    sum(close_price::DOUBLE * volume) AS traded_value,
    avg((close_price - open_price)::DOUBLE / open_price::DOUBLE * 100) FILTER (open_price > 0) AS avg_return
FROM (SELECT *, year(full_date)::INT AS year, quarter(full_date)::INT AS quarter FROM ({{dated_facts}}))
JOIN dim_time USING (time_key)
GROUP BY period_code, ROLLUP (sector, year, quarter)
