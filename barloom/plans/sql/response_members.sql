SELECT
    response_id,
    if(json_valid(body), body, NULL)::JSON AS document,
    if(json_type(document, '$.batch_id') = 'VARCHAR', document ->> '$.batch_id', NULL) AS given_batch_id,
    if(json_type(document, '$.data') = 'OBJECT', json_keys(document, '$.data'), NULL) AS names,
    if(names IS NULL, [], document -> '$.data.*') AS members
FROM extract_responses
