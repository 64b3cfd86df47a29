WITH companies AS (
    SELECT DISTINCT ON (request_id, ticker) request_id, ticker, vendor_profiles.*
    FROM ({{request_tickers}})
    JOIN vendor_profiles ON symbol = upper(ticker) AND epoch_us(fetched_at) <= epoch_us(requested_at)
    ORDER BY request_id, ticker, fetched_at DESC, snapshot_id DESC
)
SELECT
    request_id, ticker, quote_id, strftime(trade_date, '%Y-%m-%d') AS bar_date, open_price, high_price,
    low_price, close_price, volume, coalesce(dividends, 0) AS dividend, industry, sector, full_time_employees,
    market_cap, previous_close, average_volume, currency, dividend_rate, dividend_yield, trailing_pe, forward_pe
FROM ({{requested_quotes}}) LEFT JOIN companies USING (request_id, ticker)
