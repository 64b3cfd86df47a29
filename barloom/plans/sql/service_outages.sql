WITH islands AS (
    SELECT
        *,
        row_number() OVER in_order AS call_no,
        call_no - row_number() OVER (PARTITION BY step_name, succeeded ORDER BY call_time, call_id) AS island,
        lead(call_time) OVER in_order AS next_time
    FROM ({{step_calls}})
    WINDOW in_order AS (PARTITION BY step_name ORDER BY call_time, call_id)
)
SELECT
    step_name, arg_min(call_id, call_no) AS first_call_id, min(call_time) AS started_at,
    last(next_time ORDER BY call_no) AS recovered_at, count(*) AS failed_calls
FROM islands
WHERE NOT succeeded
GROUP BY step_name, island
HAVING count(*) >= 2
