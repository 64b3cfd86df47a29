WITH typed AS (
    SELECT
        *,
        [
            if(json_type(element, name) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), (element ->> name)::DOUBLE, NULL)
            FOR name IN ['Open', 'High', 'Low', 'Close', 'Volume', 'Dividend', 'marketCap']
        ] AS numbers,
        [
            if(json_type(element, name) = 'VARCHAR', element ->> name, NULL)
            FOR name IN ['Ticker', 'Date', 'sector']
        ] AS texts
    FROM ({{response_elements}})
)
SELECT
    response_id, record_no, batch_id, entry_name, texts[1] AS ticker, texts[2] AS bar_date,
    numbers[1] AS open_price, numbers[2] AS high_price, numbers[3] AS low_price, numbers[4] AS close_price,
    try_cast(trunc(numbers[5]) AS BIGINT) AS volume, numbers[6] AS dividend, texts[3] AS sector,
    try_cast(trunc(numbers[7]) AS BIGINT) AS market_cap
FROM typed
