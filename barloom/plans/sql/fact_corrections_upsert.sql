WITH candles AS (
    SELECT ticker, trade_day, COLUMNS('_price$')::DECIMAL(12, 4), volume
    FROM ({{daily_candles}})
    WHERE high_price < 100000000
),
stored AS (SELECT * FROM ({{dated_facts}}) JOIN dim_time USING (time_key) WHERE period_code = '1mo')
SELECT
    ticker, trade_day, if(fact_id IS NULL, 'inserted', 'updated') AS action, count(*) AS facts_written,
    c.open_price, c.high_price, c.low_price, c.close_price, c.volume
FROM candles AS c LEFT JOIN stored AS s ON ticker_symbol = ticker AND full_date = trade_day
WHERE fact_id IS NULL
    OR (c.open_price, c.high_price, c.low_price, c.close_price, c.volume)
        <> (s.open_price, s.high_price, s.low_price, s.close_price, s.volume)
GROUP BY ALL
