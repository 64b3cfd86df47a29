WITH keyed AS (
    SELECT
        *,
        (SELECT min(ticker_key) FROM dim_ticker WHERE is_current AND ticker_symbol = fact.ticker_symbol)
            AS ticker_key,
        (SELECT min(date_key) FROM dim_date WHERE full_date = trade_day) AS date_key,
        (SELECT min(time_key) FROM dim_time WHERE (period_code, hour_of_day, minute_of_hour) = ('1mo', 16, 0))
            AS time_key
    FROM ({{feed_facts}}) AS fact
)
SELECT
    ticker_symbol, trade_day, ticker_key IS NULL AS new_ticker, date_key IS NULL AS new_date,
    * EXCLUDE (ticker_symbol, trade_day, ticker_key, date_key, time_key)
FROM keyed ANTI JOIN fact_stock_prices USING (ticker_key, date_key, time_key)
