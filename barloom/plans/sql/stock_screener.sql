WITH latest AS (
    SELECT DISTINCT ON (ticker) * FROM ({{transform_records}}) ORDER BY ticker, bar_time DESC, record_id DESC
)
SELECT
    sector, market_cap_category,
    (row_number() OVER (PARTITION BY sector, market_cap_category ORDER BY sharpe_ratio DESC, ticker))::INT
        AS place,
    ticker, bar_time, close_price, sharpe_ratio, max_drawdown, rsi_14, price_vs_ma30, pe_vs_sector_avg
FROM latest
WHERE sector NOT IN ('', 'Unknown') AND market_cap_category IS NOT NULL AND sharpe_ratio IS NOT NULL
QUALIFY place <= 10
