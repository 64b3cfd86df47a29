WITH totals AS (
    SELECT
        count(*) AS runs_count,
        count(*) FILTER (status = 'completed') AS completed_runs,
        count(*) FILTER (status = 'partial') AS partial_runs,
        count(*) FILTER (status = 'error') AS error_runs,
        max(started_at) AS last_run,
        coalesce(last(status ORDER BY started_at, run_id), 'initialized') AS status
    FROM ({{run_status}})
)
SELECT *, CASE status WHEN 'initialized' THEN 'degraded' WHEN 'error' THEN 'unhealthy' ELSE 'healthy' END AS health
FROM totals
