WITH counted AS (
    SELECT *, [json_array_length(member) FOR member IN members IF json_type(member) = 'ARRAY'] AS sizes
    FROM ({{response_members}})
)
SELECT
    response_id,
    CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN names IS NULL THEN 'no_data_key'
        WHEN list_sum(sizes) > 0 THEN 'ok'
        ELSE 'no_records'
    END AS status,
    len(sizes) AS tickers_delivered,
    len(members) - len(sizes) AS tickers_failed,
    coalesce(list_sum(sizes), 0)::BIGINT AS records
FROM counted
