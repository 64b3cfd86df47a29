-- The quotes that each request selects for each of its tickers.
SELECT *
FROM ({{request_tickers}})
JOIN ({{period_lengths}}) USING (period_code)
JOIN (SELECT DISTINCT * FROM vendor_history) ON symbol = upper(ticker) AND trade_date <= requested_at::DATE
QUALIFY dense_rank() OVER (PARTITION BY request_id, ticker ORDER BY trade_date DESC) <= dates
    OR trade_date > max(trade_date) OVER (PARTITION BY request_id, ticker) - to_months(months)
