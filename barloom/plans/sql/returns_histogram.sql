SELECT
    ticker, bin_no, bin_no / 2 AS bin_start, count(*) AS bars,
    count(*) / sum(count(*)) OVER (PARTITION BY ticker) AS share
FROM (SELECT ticker, floor(daily_return * 2)::BIGINT AS bin_no FROM ({{feed_batch}}))
GROUP BY ticker, bin_no
