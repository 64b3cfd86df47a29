WITH records AS (SELECT * FROM raw_bars)
SELECT
    batch_id,
    if(bool_or(reason IS NULL), 'success', 'no_valid_records') AS status,
    count(*) AS records_in,
    count(*) FILTER (reason IS NULL) AS records_processed,
    count(reason) AS records_cleaned,
    count(*) FILTER (reason = 'missing_field') AS missing_field,
    count(*) FILTER (reason = 'bad_ticker') AS bad_ticker,
    count(*) FILTER (reason = 'not_finite') AS not_finite,
    count(*) FILTER (reason = 'bad_price') AS bad_price,
    count(*) FILTER (reason = 'bad_volume') AS bad_volume,
    count(*) FILTER (reason = 'bad_range') AS bad_range,
    count(*) FILTER (reason = 'bad_date') AS bad_date
FROM ({{checked_records}})
GROUP BY batch_id
