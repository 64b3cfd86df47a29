-- Every quote once for each period that covers it.
WITH aged AS (
    SELECT
        *,
        dense_rank() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS age,
        max(trade_date) OVER (PARTITION BY symbol) AS latest
    FROM (SELECT DISTINCT * FROM vendor_history)
)
SELECT * FROM aged JOIN ({{period_lengths}}) ON age <= dates OR trade_date > latest - to_months(months)
