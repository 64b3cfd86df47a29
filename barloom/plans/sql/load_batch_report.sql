WITH selected AS (
    SELECT request_id, symbol AS standard, bool_or(quote_id IN (SELECT quote_id FROM ({{valid_quotes}}))) AS usable
    FROM ({{requested_quotes}})
    GROUP BY ALL
),
won AS (
    SELECT request_id, ticker_symbol AS standard, count(*) AS facts FROM ({{load_requested_tickers}}) GROUP BY ALL
)
SELECT
    request_id, item_no, standard AS ticker,
    if(usable, 'success', 'failed') AS status,
    CASE
        WHEN standard = '' THEN 'ticker_required'
        WHEN usable IS NULL THEN 'no_data'
        WHEN NOT usable THEN 'no_valid_records'
    END AS error_code,
    CASE
        WHEN usable AND item_no = min(item_no) OVER (PARTITION BY request_id, standard) THEN coalesce(facts, 0)
        WHEN usable THEN 0
    END AS loaded_records
FROM ({{request_items}})
LEFT JOIN selected USING (request_id, standard)
LEFT JOIN won USING (request_id, standard)
