SELECT
    post_id,
    CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN NOT json_exists(document, '$.raw_data') THEN 'raw_data_required'
        WHEN elements IS NULL THEN 'raw_data_not_list'
        WHEN kept IS NULL THEN 'no_valid_records'
        ELSE 'success'
    END AS status,
    if(elements IS NULL, NULL, coalesce(kept, 0)) AS records_processed,
    len(elements) - records_processed AS records_cleaned
FROM ({{posted_lists}})
LEFT JOIN (SELECT post_id, count(*) AS kept FROM ({{clean_posted_records}}) GROUP BY post_id) USING (post_id)
