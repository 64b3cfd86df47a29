SELECT
    ticker, grain, date_trunc(unit, trade_day)::DATE AS period_start,
    arg_min(open_price, trade_day) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
    arg_max(close_price, trade_day) AS close_price, sum(volume)::BIGINT AS volume, count(*) AS days
FROM ({{daily_candles}}), (VALUES ('1W', 'week'), ('1M', 'month')) AS grains (grain, unit)
GROUP BY ticker, grain, period_start
