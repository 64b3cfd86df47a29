-- However the requests are cut into cycles, the facts are those of loading them all at once.
SELECT * FROM ({{load_requested_tickers}})
