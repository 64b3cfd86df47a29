WITH arrivals AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS arrival_day, arrival_day - bar_time::DATE AS delay
    FROM ({{clean_bars}}) JOIN raw_bars USING (record_id)
)
SELECT
    date_trunc('month', arrival_day)::DATE AS month_start, count(*) AS bars,
    count(*) FILTER (delay > 1) AS over_a_day_late, count(*) FILTER (delay > 7) AS over_a_week_late,
    count(*) FILTER (delay > 30) AS over_a_month_late, avg(delay) AS mean_delay_days, max(delay)::INT AS max_delay_days
FROM arrivals
GROUP BY month_start
