WITH bars AS (
    SELECT struct_pack(requested_at, request_id, period_code, ticker) AS batch, *
    FROM ({{valid_quotes}})
    JOIN (SELECT DISTINCT requested_at, request_id, period_code, quote_id FROM ({{requested_quotes}}))
        USING (quote_id)
)
SELECT
    ticker_symbol, trade_day, batch.period_code AS period_code, batch.request_id AS request_id,
    * EXCLUDE (batch, record_id, bar_time, ticker_symbol, trade_day)
FROM ({{fitting_facts}})
QUALIFY row_number() OVER (PARTITION BY ticker_symbol, trade_day, batch.period_code ORDER BY batch, record_id) = 1
