WITH elements AS (
    SELECT post_id, generate_subscripts(elements, 1)::INT AS record_no, unnest(elements) AS element
    FROM ({{posted_lists}})
)
SELECT
    post_id, record_no, ticker, bar_time, open_price, high_price, low_price, close_price, volume, dividend,
    industry, sector, market_cap, average_volume, trailing_pe, forward_pe
FROM ({{converted_records}})
