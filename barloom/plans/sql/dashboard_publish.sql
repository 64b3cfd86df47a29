WITH returns AS (
    SELECT
        batch[1] AS symbol, batch[2] AS period_code, floor(daily_return * 2)::BIGINT AS bin_no,
        first(daily_return) OVER (PARTITION BY batch ORDER BY bar_time DESC, record_id DESC) AS last_return
    FROM ({{period_batches}})
)
SELECT
    symbol, period_code, bin_no, bin_no / 2 AS bin_start, bars, last_close, period_return, period_high, period_low,
    avg_volume, volatility, data_points, last_return
FROM (SELECT symbol, period_code, bin_no, last_return, count(*) AS bars FROM returns GROUP BY ALL)
JOIN ({{stats_panel}}) USING (symbol, period_code)
