-- Each row of `bars` against the sector and industry means of its batch.
WITH means AS (
    SELECT
        *,
        if(sector = 'Unknown', NULL, avg(daily_return) OVER (PARTITION BY batch, sector)) AS sector_mean,
        if(industry = 'Unknown', NULL, avg(daily_return) OVER (PARTITION BY batch, industry)) AS industry_mean,
        if(sector = 'Unknown', NULL, avg(nullif(trailing_pe, 0)) OVER (PARTITION BY batch, sector)) AS pe_mean
    FROM bars
)
SELECT
    batch, record_id,
    round_even(sector_mean * 10000, 0) / 10000 AS sector_avg_return,
    round_even((daily_return - sector_mean) * 10000, 0) / 10000 AS sector_relative_performance,
    round_even(industry_mean * 10000, 0) / 10000 AS industry_avg_return,
    round_even((daily_return - industry_mean) * 10000, 0) / 10000 AS industry_relative_performance,
    if(pe_mean > 0, round_even(nullif(trailing_pe, 0) / pe_mean * 10000, 0) / 10000, NULL) AS pe_vs_sector_avg
FROM means
