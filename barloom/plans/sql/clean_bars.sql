WITH records AS (SELECT * FROM raw_bars)
SELECT
    record_id, ticker, bar_time, open_price, high_price, low_price, close_price, volume,
    if(isfinite(dividend), dividend, 0) AS dividend,
    industry, sector, market_cap,
    if(isfinite(trailing_pe), trailing_pe, NULL) AS trailing_pe,
    if(isfinite(forward_pe), forward_pe, NULL) AS forward_pe,
    if(isfinite(dividend_yield), dividend_yield, NULL) AS dividend_yield,
    if(isfinite(dividend_rate), dividend_rate, NULL) AS dividend_rate,
    average_volume,
    if(isfinite(previous_close), previous_close, NULL) AS previous_close
FROM ({{valid_records}})
