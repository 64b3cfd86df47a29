WITH priced AS (
    SELECT
        ticker, bar_time::DATE AS trade_day, first(open_price ORDER BY bar_time) AS open_price,
        max(high_price) AS high_price, min(low_price) AS low_price,
        last(close_price ORDER BY bar_time) AS close_price, sum(volume)::BIGINT AS volume, count(*) AS bars,
        last(sector ORDER BY bar_time) AS sector, last(market_cap ORDER BY bar_time) AS market_cap
    FROM ({{corrected_bars}})
    GROUP BY ticker, trade_day
)
SELECT * EXCLUDE (sector, market_cap), sector, market_cap FROM ({{open_to_close_returns}})
