WITH priced AS (SELECT *, post_id AS batch, record_no AS record_id FROM ({{clean_posted_records}}))
SELECT * RENAME (batch AS post_id) FROM ({{document_metrics}})
