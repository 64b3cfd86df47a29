-- The rows of `bars` that fit the stored decimals, with their stored values last.
SELECT
    batch, record_id, bar_time, ticker AS ticker_symbol, bar_time::DATE AS trade_day,
    COLUMNS('^(open|high|low|close)_price$')::DECIMAL(12, 4), volume, ma_7, ma_30, rsi, daily_return, volatility
FROM ({{fact_indicators}})
WHERE greatest(high_price, ma_7, ma_30) < 100000000 AND greatest(0, daily_return, volatility) < 10000
