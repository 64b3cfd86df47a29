WITH bars AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(bar_time)) AS bar_time)
    FROM traded_bars
    WHERE isfinite(high_price) AND low_price > 0 AND volume >= 0
        AND open_price BETWEEN low_price AND high_price AND close_price BETWEEN low_price AND high_price
),
splits AS (
    SELECT DISTINCT ON (symbol, ex_date) symbol, ex_date, split_ratio
    FROM corporate_actions
    WHERE isfinite(split_ratio) AND split_ratio > 0
    ORDER BY symbol, ex_date, action_id DESC
),
factors AS (
    SELECT bar_id, coalesce(product(split_ratio), 1) AS factor
    FROM (SELECT *, max(bar_time) OVER (PARTITION BY symbol) AS latest FROM bars) AS bar
    LEFT JOIN splits ON splits.symbol = bar.symbol AND ex_date > bar_time::DATE AND ex_date <= latest::DATE
    GROUP BY bar_id
)
SELECT
    bar_id, symbol, bar_time, factor AS split_factor, open_price / factor AS open_price,
    high_price / factor AS high_price, low_price / factor AS low_price, close_price / factor AS close_price,
    volume * factor AS volume, if(isfinite(dividend), dividend, 0) / factor AS dividend
FROM bars JOIN factors USING (bar_id)
