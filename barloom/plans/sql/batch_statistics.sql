-- The key statistics of each ticker and batch in `bars`.
SELECT
    batch, ticker, max(bar_time) AS last_time,
    last(close_price ORDER BY bar_time, record_id) AS last_close,
    (last_close - first(open_price ORDER BY bar_time, record_id))
        / nullif(first(open_price ORDER BY bar_time, record_id), 0) * 100 AS period_return,
    max(high_price) AS period_high, min(low_price) AS period_low, avg(volume) AS avg_volume,
    stddev_samp(daily_return) AS volatility, count(*) AS data_points
FROM bars
GROUP BY batch, ticker
