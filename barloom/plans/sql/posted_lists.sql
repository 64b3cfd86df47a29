SELECT
    post_id,
    if(json_valid(body), body, NULL)::JSON AS document,
    if(json_type(document, '$.raw_data') = 'ARRAY', document -> '$.raw_data[*]', NULL) AS elements
FROM transform_posts
