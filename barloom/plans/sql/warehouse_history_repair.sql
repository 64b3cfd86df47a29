WITH versions AS (
    SELECT
        min(ticker_key) AS ticker_key, ticker_symbol, (row_number() OVER history)::INT AS version_no, effective_date,
        lead(effective_date) OVER history AS end_date, lead(effective_date) OVER history IS NULL AS is_current,
        count(*) - 1 AS rows_merged
    FROM dim_ticker
    GROUP BY ticker_symbol, effective_date
    WINDOW history AS (PARTITION BY ticker_symbol ORDER BY effective_date)
),
placed AS (
    SELECT versions.ticker_key, stored.ticker_key AS key_before
    FROM fact_stock_prices
    JOIN dim_ticker AS stored USING (ticker_key)
    LEFT JOIN dim_date USING (date_key)
    JOIN versions USING (ticker_symbol)
    WHERE (versions.version_no = 1 OR versions.effective_date <= coalesce(full_date, stored.effective_date))
        AND (versions.is_current OR coalesce(full_date, stored.effective_date) < versions.end_date)
)
SELECT versions.*, count(key_before) AS facts, count(*) FILTER (key_before <> ticker_key) AS facts_moved
FROM versions LEFT JOIN placed USING (ticker_key)
GROUP BY ALL
