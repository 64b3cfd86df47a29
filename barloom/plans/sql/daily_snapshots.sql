SELECT
    symbol AS ticker_symbol, company_name, sector, industry, market_cap,
    make_timestamp(epoch_us(fetched_at))::DATE AS effective_date
FROM vendor_profiles
QUALIFY row_number() OVER (PARTITION BY symbol, effective_date ORDER BY fetched_at DESC, snapshot_id DESC) = 1
