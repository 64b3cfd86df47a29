SELECT
    run_id, make_timestamp(epoch_us(min(started_at))) AS started_at, count(DISTINCT call_id) AS calls,
    count(*) FILTER (step_name = 'load' AND http_status IN (200, 201)) > 0 AS load_ok,
    count(*) FILTER (step_name = 'refresh' AND http_status = 200) > 0 AS refresh_ok,
    ['error', 'partial', 'completed'][1 + load_ok::INT + refresh_ok::INT] AS status
FROM scheduler_calls
GROUP BY run_id
