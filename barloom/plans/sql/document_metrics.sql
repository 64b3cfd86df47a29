-- Every metric of the rows of `priced`, each `batch` on its own.
WITH bars AS ({{open_to_close_returns}}), windows AS ({{default_windows}})
SELECT
    batch, record_id AS record_no, ticker, bar_time, close_price, daily_return, price_range, typical_price,
    relative_volume, volume_weighted_price, pe_growth, market_cap_category, ma_7, ma_30, volatility_7,
    volatility_30, price_change_pct, price_vs_ma7, price_vs_ma30, volume_ma_7, volume_trend, rsi_14,
    sector_avg_return, sector_relative_performance, industry_avg_return, industry_relative_performance,
    pe_vs_sector_avg, max_drawdown, sharpe_ratio, value_at_risk_5, return_skewness, return_kurtosis
FROM ({{all_metrics}})
