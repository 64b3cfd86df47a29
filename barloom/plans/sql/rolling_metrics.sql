-- The rolling indicators of `bars`, per batch, with the window lengths in `windows`.
WITH stepped AS (
    SELECT
        *,
        row_number() OVER series AS bar_no,
        lag(close_price) OVER series AS previous,
        count(*) OVER (PARTITION BY batch, ticker) >= short_bars
            AND count(*) OVER (PARTITION BY batch) > short_bars AS enough
    FROM bars, windows
    WINDOW series AS (PARTITION BY batch, ticker ORDER BY bar_time, record_id)
),
rolled AS (
    SELECT
        batch, record_id,
        list_avg(list(close_price) OVER short_frame) AS short_mean,
        if(bar_no >= long_bars, list_avg(list(close_price) OVER long_frame), NULL) AS long_mean,
        stddev_samp(daily_return / 100) OVER short_frame AS short_deviation,
        if(bar_no >= volatility_bars, stddev_samp(daily_return / 100) OVER volatility_frame, NULL) AS deviation,
        (close_price - previous) / nullif(previous, 0) * 100 AS change,
        avg(volume) OVER short_frame AS volume_mean,
        if(bar_no >= rsi_bars, sum(if(close_price > previous, close_price - previous, 0)) OVER rsi_frame, NULL)
            AS gains,
        sum(if(close_price < previous, previous - close_price, 0)) OVER rsi_frame AS losses
    FROM stepped
    WHERE enough
    WINDOW
        short_frame AS (PARTITION BY batch, ticker ORDER BY bar_no ROWS short_bars - 1 PRECEDING),
        long_frame AS (PARTITION BY batch, ticker ORDER BY bar_no ROWS long_bars - 1 PRECEDING),
        volatility_frame AS (PARTITION BY batch, ticker ORDER BY bar_no ROWS volatility_bars - 1 PRECEDING),
        rsi_frame AS (PARTITION BY batch, ticker ORDER BY bar_no ROWS rsi_bars - 1 PRECEDING)
)
SELECT
    batch, record_id,
    round_even(short_mean * 10000, 0) / 10000 AS ma_7,
    round_even(long_mean * 10000, 0) / 10000 AS ma_30,
    round_even(short_deviation * 10000, 0) / 10000 AS volatility_7,
    round_even(deviation * 10000, 0) / 10000 AS volatility_30,
    round_even(change * 10000, 0) / 10000 AS price_change_pct,
    round_even((close_price - short_mean) / nullif(short_mean, 0) * 100 * 10000, 0) / 10000 AS price_vs_ma7,
    round_even((close_price - long_mean) / nullif(long_mean, 0) * 100 * 10000, 0) / 10000 AS price_vs_ma30,
    round_even(volume_mean * 10000, 0) / 10000 AS volume_ma_7,
    round_even((volume - volume_mean) / nullif(volume_mean, 0) * 100 * 10000, 0) / 10000 AS volume_trend,
    round_even(100 * (gains / nullif(gains + losses, 0)) * 10000, 0) / 10000 AS rsi_14,
    if(close_price < previous, 'down', 'up') AS volume_direction
FROM stepped LEFT JOIN rolled USING (batch, record_id)
