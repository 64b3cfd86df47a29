-- Each row of `bars` with its compounded return, peak and drawdown.
SELECT
    *,
    max(cumulative_return) OVER (PARTITION BY batch, ticker ORDER BY bar_time, record_id) AS peak,
    (cumulative_return - peak) / nullif(peak, 0) AS drawdown
FROM (
    SELECT
        *,
        product(1 + daily_return / 100) OVER (PARTITION BY batch, ticker ORDER BY bar_time, record_id)
            AS cumulative_return
    FROM bars
)
