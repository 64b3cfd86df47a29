WITH load_requests AS (
    SELECT
        run_id AS request_id, started_at AS requested_at, ticker_symbol AS tickers, '1mo' AS period_code,
        NULL::VARCHAR AS batch_id
    FROM (SELECT DISTINCT ticker_symbol FROM dim_ticker WHERE is_current), (
        SELECT * FROM ({{run_status}})
        QUALIFY row_number() OVER (PARTITION BY started_at::DATE ORDER BY started_at, run_id) = 1
    )
)
SELECT * EXCLUDE (period_code) RENAME (request_id AS run_id) FROM ({{load_requested_tickers}})
