SELECT
    symbol AS ticker, make_timestamp(epoch_us(fetched_at)) AS fetched_at, industry, sector, full_time_employees,
    market_cap, previous_close, average_volume, currency, dividend_rate, dividend_yield, trailing_pe, forward_pe
FROM vendor_profiles
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, snapshot_id DESC) = 1
