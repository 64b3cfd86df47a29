-- The valid bars among the JSON values in `elements`.
WITH spelled AS (
    SELECT
        *,
        [
            if(regexp_full_match(element ->> name, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'),
                try_cast(element ->> name AS DOUBLE), NULL)
            FOR name IN ['Open', 'High', 'Low', 'Close', 'Dividend']
        ] AS loose,
        [
            if(json_type(element, name) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), (element ->> name)::DOUBLE, NULL)
            FOR name IN ['Volume', 'marketCap', 'averageVolume', 'trailingPE', 'forwardPE']
        ] AS numbers,
        [
            if(json_type(element, name) = 'VARCHAR', element ->> name, if(json_exists(element, name), NULL, ''))
            FOR name IN ['Ticker', 'Date', 'industry', 'sector']
        ] AS texts
    FROM elements
),
records AS (
    SELECT
        * EXCLUDE (element, loose, numbers, texts),
        texts[1] AS ticker, texts[2] AS bar_date,
        loose[1] AS open_price, loose[2] AS high_price, loose[3] AS low_price, loose[4] AS close_price,
        if(regexp_full_match(element ->> 'Volume', '\s*[+-]?\d+\s*'),
            try_cast(element ->> 'Volume' AS BIGINT), try_cast(trunc(numbers[1]) AS BIGINT)) AS volume,
        coalesce(loose[5], 0) AS dividend, texts[3] AS industry, texts[4] AS sector,
        try_cast(trunc(numbers[2]) AS BIGINT) AS market_cap,
        try_cast(trunc(numbers[3]) AS BIGINT) AS average_volume,
        numbers[4] AS trailing_pe, numbers[5] AS forward_pe
    FROM spelled
    WHERE loose[5] IS NOT NULL OR NOT json_exists(element, 'Dividend')
)
SELECT * FROM ({{valid_records}})
