-- Each row of `bars` with every metric.
SELECT * EXCLUDE (volume_direction, n)
FROM bars
JOIN ({{per_bar_metrics}}) USING (batch, record_id)
JOIN ({{rolling_metrics}}) USING (batch, record_id)
JOIN ({{peer_metrics}}) USING (batch, record_id)
JOIN ({{rounded_risks}}) USING (batch, ticker)
