-- The vendor quotes that are valid as bars, each once, with their return.
WITH records AS (
    SELECT DISTINCT *, symbol AS ticker, strftime(trade_date, '%Y-%m-%d') AS bar_date, quote_id AS record_id
    FROM vendor_history
),
priced AS ({{valid_records}})
SELECT * FROM ({{open_to_close_returns}})
