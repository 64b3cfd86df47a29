WITH bars AS ({{feed_batch}})
SELECT record_id, ticker, bar_time, cumulative_return, peak, drawdown FROM ({{drawdowns}})
