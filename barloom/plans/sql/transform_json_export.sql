SELECT
    record_id, ticker, strftime(bar_time, '%Y-%m-%dT%H:%M:%SZ') AS bar_date, close_price, volume,
    round_even(dividend * 10000, 0) / 10000 AS dividend, industry, sector, market_cap,
    round_even(trailing_pe * 10000, 0) / 10000 AS trailing_pe, daily_return, ma_7, rsi_14, sharpe_ratio
FROM ({{transform_records}})
