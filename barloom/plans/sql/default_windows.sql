SELECT 7 AS short_bars, 30 AS long_bars, 30 AS volatility_bars, 14 AS rsi_bars
