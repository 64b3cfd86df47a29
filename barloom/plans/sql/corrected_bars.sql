SELECT * FROM ({{feed_batch}}) QUALIFY record_id = max(record_id) OVER (PARTITION BY ticker, bar_time)
