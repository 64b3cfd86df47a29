SELECT
    (row_number() OVER (ORDER BY started_at DESC, call_id DESC))::INT AS recency, call_id, run_id, step_name,
    make_timestamp(epoch_us(started_at)) AS started_at, error_text
FROM (SELECT DISTINCT * FROM scheduler_calls)
WHERE error_text IS NOT NULL
QUALIFY recency <= 10
