WITH changed AS (
    SELECT *
    FROM ({{daily_snapshots}})
    QUALIFY (company_name, sector, industry, market_cap) IS DISTINCT FROM
        lag((company_name, sector, industry, market_cap)) OVER (PARTITION BY ticker_symbol ORDER BY effective_date)
)
SELECT
    ticker_symbol, (row_number() OVER in_order)::INT AS version_no, company_name, sector, industry, market_cap,
    effective_date, lead(effective_date) OVER in_order AS end_date, end_date IS NULL AS is_current
FROM changed
WINDOW in_order AS (PARTITION BY ticker_symbol ORDER BY effective_date)
