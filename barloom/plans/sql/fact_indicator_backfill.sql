WITH priced AS (
    SELECT
        [ticker_symbol, period_code] AS batch, ticker_symbol AS ticker, full_date AS bar_time,
        fact_id AS record_id, open_price::DOUBLE AS open_price, close_price::DOUBLE AS close_price, volume
    FROM ({{dated_facts}}) JOIN dim_time USING (time_key)
    QUALIFY fact_id = min(fact_id) OVER (PARTITION BY ticker_symbol, period_code, full_date)
),
bars AS ({{open_to_close_returns}})
SELECT
    record_id AS fact_id, ticker AS ticker_symbol, batch[2] AS period_code, bar_time AS full_date,
    ma_7, ma_30, rsi, daily_return, volatility
FROM ({{fact_indicators}})
