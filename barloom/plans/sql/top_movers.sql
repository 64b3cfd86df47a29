SELECT
    trade_day, if(daily_return > 0, 'gainer', 'loser') AS side,
    (row_number() OVER (PARTITION BY trade_day, side ORDER BY abs(daily_return) DESC, ticker))::INT AS place,
    ticker, daily_return, close_price, volume
FROM ({{daily_candles}})
WHERE daily_return <> 0
QUALIFY place <= 10
