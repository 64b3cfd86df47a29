-- The clean bars with their returns, as one batch.
WITH priced AS ({{clean_bars}})
SELECT 0 AS batch, * FROM ({{open_to_close_returns}})
