WITH entries AS (
    SELECT
        response_id, given_batch_id, generate_subscripts(members, 1) AS entry_no, unnest(names) AS entry_name,
        unnest(members) AS member
    FROM ({{response_members}})
),
listed AS (
    SELECT *, generate_subscripts(member -> '$[*]', 1) AS element_no, unnest(member -> '$[*]') AS element
    FROM entries
    WHERE json_type(member) = 'ARRAY'
)
SELECT
    response_id,
    (row_number() OVER (PARTITION BY response_id ORDER BY entry_no, element_no))::INT AS record_no,
    coalesce(given_batch_id, 'unknown') AS batch_id, entry_name, element
FROM listed
