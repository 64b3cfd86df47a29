WITH bars AS ({{feed_batch}}),
windows AS (SELECT 10 AS short_bars, 50 AS long_bars, 20 AS volatility_bars, 9 AS rsi_bars)
SELECT
    record_id, ticker, bar_time, daily_return, ma_7, ma_30, volatility_7, volatility_30, price_change_pct,
    price_vs_ma7, price_vs_ma30, volume_ma_7, volume_trend, rsi_14,
    NULL::DOUBLE AS sector_avg_return, NULL::DOUBLE AS sector_relative_performance,
    NULL::DOUBLE AS industry_avg_return, NULL::DOUBLE AS industry_relative_performance,
    NULL::DOUBLE AS pe_vs_sector_avg,
    max_drawdown, sharpe_ratio, value_at_risk_5, return_skewness, return_kurtosis
FROM ({{all_metrics}})
