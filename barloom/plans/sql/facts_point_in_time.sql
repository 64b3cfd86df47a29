SELECT DISTINCT ON (fact_id)
    fact_id, fact.ticker_symbol, full_date, valid.ticker_key AS valid_key, version_no, valid.sector, industry,
    market_cap, coalesce(valid.ticker_key <> fact.ticker_key, false) AS key_differs
FROM ({{dated_facts}}) AS fact
LEFT JOIN dim_ticker AS valid
    ON valid.ticker_symbol = fact.ticker_symbol
    AND effective_date <= full_date AND full_date < coalesce(end_date, 'infinity'::DATE)
ORDER BY fact_id, effective_date DESC, valid.ticker_key
