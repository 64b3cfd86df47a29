WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY ticker ORDER BY bar_time, record_id) AS bar_no,
        bar_no - row_number() OVER (PARTITION BY ticker, zone ORDER BY bar_time, record_id) AS island,
        count(*) OVER (PARTITION BY ticker) AS last_no
    FROM ({{rsi_zones}})
)
SELECT
    ticker, row_number() OVER (PARTITION BY ticker ORDER BY min(bar_no)) AS episode_no, zone,
    min(bar_time) AS start_time, max(bar_time) AS end_time, count(*) AS bars,
    if(zone = 'oversold', min(rsi_14), max(rsi_14)) AS extreme_rsi, max(bar_no) = max(last_no) AS is_open
FROM islands
WHERE zone <> 'neutral'
GROUP BY ticker, zone, island
