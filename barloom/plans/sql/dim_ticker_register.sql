-- Leaves out ticker_key: which new symbol gets which key is arbitrary.
WITH known AS (
    SELECT DISTINCT ON (ticker_symbol) * FROM dim_ticker WHERE is_current ORDER BY ticker_symbol, ticker_key
),
profiles AS (
    SELECT DISTINCT ON (symbol) * FROM vendor_profiles ORDER BY symbol, fetched_at DESC, snapshot_id DESC
),
incoming AS (SELECT DISTINCT ticker AS ticker_symbol FROM ({{clean_bars}}))
SELECT ticker_symbol, false AS is_new, company_name, sector, industry, market_cap, version_no
FROM incoming JOIN known USING (ticker_symbol)
UNION ALL
SELECT
    ticker_symbol, true,
    if(company_name <> '', company_name, ticker_symbol || ' Corporation'),
    if(sector <> '', sector, 'Technology'),
    if(industry <> '', industry, 'Software'),
    coalesce(market_cap, 1000000000), 1
FROM incoming ANTI JOIN known USING (ticker_symbol) LEFT JOIN profiles ON symbol = ticker_symbol
