-- Leaves out batch_id, which may be a new UUID.
SELECT
    request_id, stripped AS ticker,
    (row_number() OVER (PARTITION BY request_id ORDER BY min(item_no)))::INT AS list_position,
    requested_at, period_code, batch_id IS NULL OR batch_id = '' AS batch_generated
FROM ({{request_items}})
WHERE stripped <> ''
GROUP BY request_id, stripped, requested_at, period_code, batch_id
