-- The valid quotes of every symbol and period, each such window as a batch.
SELECT [symbol, period_code] AS batch, *
FROM ({{valid_quotes}}) JOIN (SELECT quote_id, period_code FROM ({{period_quotes}})) USING (quote_id)
