-- Each call of the load and refresh steps once, with whether it succeeded.
SELECT DISTINCT
    call_id, step_name, make_timestamp(epoch_us(started_at)) AS call_time, duration_ms,
    coalesce(http_status = 200 OR (http_status = 201 AND step_name = 'load'), false) AS succeeded
FROM scheduler_calls
WHERE step_name IN ('load', 'refresh')
