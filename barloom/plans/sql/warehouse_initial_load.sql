-- Leaves out fact_id and ticker_key, whose values are arbitrary.
SELECT
    ticker_symbol, strftime(trade_day, '%Y%m%d')::BIGINT AS date_key, '1mo' AS period_code,
    * EXCLUDE (ticker_symbol, trade_day)
FROM ({{feed_facts}})
