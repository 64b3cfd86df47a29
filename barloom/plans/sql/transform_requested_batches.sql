WITH records AS (
    SELECT *, request_id AS batch, row_number() OVER (ORDER BY request_id, list_position, quote_id) AS record_id
    FROM ({{extract_batch}})
    JOIN (SELECT request_id, ticker, list_position FROM ({{request_tickers}})) USING (request_id, ticker)
),
priced AS (
    SELECT * REPLACE (
        if(isfinite(trailing_pe), trailing_pe, NULL) AS trailing_pe,
        if(isfinite(forward_pe), forward_pe, NULL) AS forward_pe
    )
    FROM ({{valid_records}})
)
SELECT
    request_id, list_position, quote_id, priced.ticker, priced.bar_time, priced.close_price, sector, industry,
    metrics.* EXCLUDE (batch, record_no, ticker, bar_time, close_price)
FROM priced JOIN ({{document_metrics}}) AS metrics ON record_no = record_id
