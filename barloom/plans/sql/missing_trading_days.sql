WITH held AS (SELECT DISTINCT ticker_symbol, full_date FROM ({{dated_facts}})),
calendar AS (SELECT DISTINCT full_date, dense_rank() OVER (ORDER BY full_date) AS day_no FROM dim_date),
lacking AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY ticker_symbol ORDER BY day_no) AS island
    FROM (SELECT ticker_symbol, min(full_date) AS first_day, max(full_date) AS last_day FROM held GROUP BY ALL)
    JOIN calendar ON full_date BETWEEN first_day AND last_day
    ANTI JOIN held USING (ticker_symbol, full_date)
)
SELECT ticker_symbol, min(full_date) AS gap_start, max(full_date) AS gap_end, count(*) AS missing_days
FROM lacking
GROUP BY ticker_symbol, island
