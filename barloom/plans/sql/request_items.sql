-- Every item of every request's list.
WITH items AS (
    SELECT
        request_id, make_timestamp(epoch_us(requested_at)) AS requested_at, batch_id,
        if(period_code IN (SELECT period_code FROM ({{period_lengths}})), period_code, '1mo') AS period_code,
        generate_subscripts(string_split(tickers, ','), 1)::INT AS item_no,
        unnest(string_split(tickers, ',')) AS spelling
    FROM (SELECT DISTINCT * FROM load_requests)
),
spellings AS (SELECT spelling FROM items)
SELECT * FROM items JOIN ({{standard_tickers}}) USING (spelling)
