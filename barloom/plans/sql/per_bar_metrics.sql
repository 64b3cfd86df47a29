-- The metrics that need one row of `bars` only.
SELECT
    batch, record_id,
    floor((high_price - low_price) * 10000 + 0.5) / 10000 AS price_range,
    floor((high_price + low_price + close_price) / 3 * 10000 + 0.5) / 10000 AS typical_price,
    if(average_volume > 0, floor(volume / average_volume * 10000 + 0.5) / 10000, 1) AS relative_volume,
    if(typical_price = 0, NULL, floor(typical_price * volume * 10000 + 0.5) / 10000) AS volume_weighted_price,
    if(trailing_pe <> 0 AND forward_pe <> 0, floor((trailing_pe - forward_pe) * 10000 + 0.5) / 10000, NULL)
        AS pe_growth,
    CASE
        WHEN coalesce(market_cap, 0) = 0 THEN NULL
        WHEN market_cap < 2000000000 THEN 'Small'
        WHEN market_cap < 10000000000 THEN 'Mid'
        ELSE 'Large'
    END AS market_cap_category
FROM bars
