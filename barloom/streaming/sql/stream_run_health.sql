SELECT
    date_trunc('hour', started_at) AS hour_start, count(*) AS runs,
    count(*) FILTER (status = 'completed') AS completed_runs,
    count(*) FILTER (status = 'partial') AS partial_runs,
    count(*) FILTER (status = 'error') AS error_runs
FROM ({{run_status}})
GROUP BY hour_start
