WITH listed AS (SELECT DISTINCT request_id, upper(ticker) AS ticker FROM ({{request_tickers}})),
candles AS ({{daily_candles}}),
pairs AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS requests
    FROM listed AS a JOIN listed AS b ON a.request_id = b.request_id AND a.ticker < b.ticker
    GROUP BY ALL
)
SELECT ticker_a, ticker_b, requests, count(*) AS common_days, corr(a.daily_return, b.daily_return) AS correlation
FROM pairs
JOIN candles AS a ON a.ticker = ticker_a
JOIN candles AS b ON b.ticker = ticker_b AND b.trade_day = a.trade_day
GROUP BY ticker_a, ticker_b, requests
HAVING count(*) >= 20 AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
