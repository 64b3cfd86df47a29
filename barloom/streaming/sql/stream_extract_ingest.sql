WITH accepted AS (
    SELECT response_id
    FROM ({{response_members}}) JOIN ({{extract_response_outcomes}}) USING (response_id)
    WHERE status = 'ok'
    QUALIFY given_batch_id IS NULL OR response_id = min(response_id) OVER (PARTITION BY given_batch_id)
)
SELECT response_id, record_no, batch_id, ticker, bar_date, close_price, volume
FROM ({{flatten_extract_responses}}) SEMI JOIN accepted USING (response_id)
