SELECT
    quote_id, symbol, strftime(trade_date, '%Y-%m-%d') AS bar_date, open_price, high_price, low_price,
    close_price, volume, coalesce(dividends, 0) AS dividend
FROM ({{period_quotes}})
WHERE period_code = '1mo'
