-- Each row of `records` with its standard ticker, its time and the first rule it breaks.
WITH spellings AS (SELECT ticker AS spelling FROM records)
SELECT
    records.*,
    standard,
    try_strptime(bar_date, ['%Y-%m-%d', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%SZ']) AS bar_time,
    [open_price, high_price, low_price, close_price] AS prices,
    CASE
        WHEN list_count(prices) < 4 OR volume IS NULL THEN 'missing_field'
        WHEN standard IS NULL OR NOT regexp_full_match(standard, '[A-Z]{1,5}') THEN 'bad_ticker'
        WHEN NOT list_bool_and([isfinite(price) FOR price IN prices]) THEN 'not_finite'
        WHEN list_min(prices) <= 0 THEN 'bad_price'
        WHEN volume < 0 THEN 'bad_volume'
        WHEN open_price NOT BETWEEN low_price AND high_price
            OR close_price NOT BETWEEN low_price AND high_price THEN 'bad_range'
        WHEN bar_time IS NULL OR year(bar_time) < 1
            OR NOT regexp_full_match(bar_date, '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\dZ?)?') THEN 'bad_date'
    END AS reason
FROM records LEFT JOIN ({{standard_tickers}}) ON spelling = ticker
