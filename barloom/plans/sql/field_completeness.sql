WITH dated AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month_start, * FROM raw_bars
),
cells AS (
    SELECT month_start, field, cell IS NULL AS missing, regexp_full_match(cell, '[\p{Z}\t-\r\x{85}]*') AS unusable
    FROM dated UNPIVOT INCLUDE NULLS (cell FOR field IN (ticker, bar_date, industry, sector, currency))
    UNION ALL
    SELECT month_start, field, cell IS NULL, NOT isfinite(cell)
    FROM dated UNPIVOT INCLUDE NULLS (cell FOR field IN (
        open_price, high_price, low_price, close_price, dividend, previous_close, dividend_rate,
        dividend_yield, trailing_pe, forward_pe
    ))
    UNION ALL
    SELECT month_start, field, cell IS NULL, false
    FROM dated UNPIVOT INCLUDE NULLS (cell FOR field IN (volume, full_time_employees, market_cap, average_volume))
)
SELECT
    month_start, field,
    count(*) AS records,
    count(*) FILTER (missing) AS null_values,
    count(*) FILTER (unusable) AS unusable_values,
    (records - null_values - unusable_values) / records AS complete_share
FROM cells
GROUP BY month_start, field
