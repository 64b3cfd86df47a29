WITH bars AS ({{feed_batch}})
SELECT * EXCLUDE (batch) RENAME (n AS bars) FROM ({{rounded_risks}})
