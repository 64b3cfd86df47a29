SELECT
    ticker, bar_time,
    count(*) AS deliveries,
    count(DISTINCT (open_price, high_price, low_price, close_price, volume)) AS variants,
    first(close_price ORDER BY record_id) AS first_close,
    last(close_price ORDER BY record_id) AS last_close,
    first(received ORDER BY record_id) AS first_received,
    last(received ORDER BY record_id) AS last_received
FROM ({{clean_bars}})
JOIN (SELECT record_id, make_timestamp(epoch_us(received_at)) AS received FROM raw_bars) USING (record_id)
GROUP BY ticker, bar_time
HAVING count(*) >= 2
