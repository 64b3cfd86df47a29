WITH records AS (SELECT * FROM raw_bars)
SELECT record_id, batch_id, ticker, bar_date, reason FROM ({{checked_records}}) WHERE reason IS NOT NULL
