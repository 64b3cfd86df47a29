WITH bars AS ({{corrected_bars}}), windows AS ({{default_windows}})
SELECT ticker, bar_time, record_id, ma_7, ma_30, volatility_7, volatility_30, rsi_14
FROM bars JOIN ({{rolling_metrics}}) USING (record_id)
