SELECT
    request_id, ticker,
    'No data found for ticker ''' || ticker || '''. It may be invalid or delisted.' AS error_text
FROM ({{request_tickers}}) ANTI JOIN ({{requested_quotes}}) USING (request_id, ticker)
