-- The valid rows of `records`, with standard tickers and rounded prices.
SELECT * EXCLUDE (standard, prices, reason) REPLACE (
    standard AS ticker,
    if(isinf(open_price * 10000), open_price, floor(open_price * 10000 + 0.5) / 10000) AS open_price,
    if(isinf(high_price * 10000), high_price, floor(high_price * 10000 + 0.5) / 10000) AS high_price,
    if(isinf(low_price * 10000), low_price, floor(low_price * 10000 + 0.5) / 10000) AS low_price,
    if(isinf(close_price * 10000), close_price, floor(close_price * 10000 + 0.5) / 10000) AS close_price
)
FROM ({{checked_records}})
WHERE reason IS NULL
