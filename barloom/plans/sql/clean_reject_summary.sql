WITH rules AS (
    SELECT unnest(['missing_field', 'bad_ticker', 'not_finite', 'bad_price', 'bad_volume', 'bad_range', 'bad_date'])
        AS reason
)
SELECT
    reason, count(record_id) AS records, count(record_id) / (SELECT nullif(count(*), 0) FROM raw_bars) AS share,
    min(record_id) AS first_record_id
FROM rules LEFT JOIN ({{clean_rejects}}) USING (reason)
GROUP BY reason
