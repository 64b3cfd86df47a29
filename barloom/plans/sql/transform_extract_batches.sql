WITH elements AS ({{response_elements}}),
priced AS (SELECT *, response_id AS batch, record_no AS record_id FROM ({{converted_records}}))
SELECT response_id, record_no, batch_id, metrics.* EXCLUDE (batch, record_no)
FROM priced JOIN ({{document_metrics}}) AS metrics USING (batch, record_no)
