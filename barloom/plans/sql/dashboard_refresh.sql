WITH bars AS ({{period_batches}}), windows AS ({{default_windows}})
SELECT
    period_code, quote_id, symbol, trade_date, open_price, high_price, low_price, close_price, volume, ma_7,
    ma_30, volume_direction, rsi_14, trend_close, volatility_7 * 100 AS volatility_pct, daily_return,
    if(daily_return >= 0, 'positive', 'negative') AS return_sign, volume_ma_7
FROM bars
JOIN ({{rolling_metrics}}) USING (batch, record_id)
JOIN ({{trend_values}}) USING (batch, record_id)
