-- Leaves out ticker_key: the keys of new versions are arbitrary.
WITH in_force AS (
    SELECT DISTINCT ON (ticker_symbol) *
    FROM dim_ticker
    WHERE is_current
    ORDER BY ticker_symbol, effective_date DESC, ticker_key
),
stored AS (
    SELECT ticker_symbol, max(effective_date) AS latest, max(version_no) AS highest FROM dim_ticker GROUP BY ALL
),
states AS (
    SELECT ticker_symbol, company_name, sector, industry, market_cap, effective_date, version_no FROM in_force
    UNION ALL
    SELECT snapshots.*, NULL
    FROM ({{daily_snapshots}}) AS snapshots LEFT JOIN stored USING (ticker_symbol)
    WHERE latest IS NULL OR effective_date > latest
),
changed AS (
    SELECT *
    FROM states
    QUALIFY (company_name, sector, industry, market_cap) IS DISTINCT FROM
        lag((company_name, sector, industry, market_cap)) OVER (PARTITION BY ticker_symbol ORDER BY effective_date)
)
SELECT
    ticker_symbol,
    coalesce(changed.version_no, coalesce(highest, 0) + count(*) FILTER (changed.version_no IS NULL) OVER in_order)::INT
        AS version_no,
    if(changed.version_no IS NULL, 'inserted', 'closed') AS change,
    company_name, sector, industry, market_cap, effective_date,
    lead(effective_date) OVER in_order AS end_date, end_date IS NULL AS is_current
FROM changed LEFT JOIN stored USING (ticker_symbol)
WINDOW in_order AS (PARTITION BY ticker_symbol ORDER BY effective_date)
QUALIFY change = 'inserted' OR NOT is_current
