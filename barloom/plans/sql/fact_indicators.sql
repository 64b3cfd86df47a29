-- Each row of `bars` with the indicators that a fact stores.
WITH windows AS ({{default_windows}})
SELECT
    bars.* EXCLUDE (daily_return),
    nullif(ma_7, 0) AS ma_7,
    nullif(ma_30, 0) AS ma_30,
    round(nullif(rsi_14, 0)::DECIMAL(9, 4), 2)::DOUBLE AS rsi,
    nullif(daily_return, 0) AS daily_return,
    nullif(volatility_7, 0) AS volatility
FROM bars JOIN ({{rolling_metrics}}) USING (batch, record_id)
