WITH paired AS (
    SELECT *, lead(effective_date) OVER in_order AS next_start, lead(sector) OVER in_order AS next_sector
    FROM dim_ticker
    WINDOW in_order AS (PARTITION BY ticker_symbol ORDER BY effective_date, version_no, ticker_key)
)
SELECT
    ticker_symbol, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
    count(next_start) FILTER (end_date IS NULL OR end_date > next_start) AS overlap_count,
    count(next_start) FILTER (end_date < next_start) AS hole_count,
    count(next_start) FILTER (sector IS DISTINCT FROM next_sector) AS sector_changes,
    current_rows = 1 AND overlap_count = 0 AND hole_count = 0 AS is_sound
FROM paired
GROUP BY ticker_symbol
