WITH bars AS ({{period_batches}})
SELECT batch[1] AS symbol, batch[2] AS period_code, * EXCLUDE (batch, ticker, last_time)
FROM ({{batch_statistics}})
