SELECT
    call_time::DATE AS call_day, step_name, count(*) AS calls, count(*) FILTER (NOT succeeded) AS failed_calls,
    count(*) FILTER (duration_ms > 2000) AS slow_calls, quantile_cont(duration_ms::DOUBLE, 0.5) AS median_ms,
    quantile_cont(duration_ms::DOUBLE, 0.95) AS p95_ms, max(duration_ms) AS max_ms,
    CASE
        WHEN median_ms IS NULL OR median_ms > 5000 OR failed_calls / calls > 0.5 THEN 'unhealthy'
        WHEN median_ms > 2000 OR failed_calls / calls > 0.01 THEN 'degraded'
        ELSE 'healthy'
    END AS health
FROM ({{step_calls}})
GROUP BY call_day, step_name
