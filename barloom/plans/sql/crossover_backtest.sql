WITH tested AS (
    SELECT
        ticker, trade_day, open_price, close_price,
        avg(close_price) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
            > 1.000000001::DOUBLE * avg(close_price) OVER (days ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS invested
    FROM ({{daily_candles}})
    WHERE open_price > 0 AND close_price > 0
    WINDOW days AS (PARTITION BY ticker ORDER BY trade_day)
    QUALIFY row_number() OVER days > 30
),
steps AS (
    SELECT
        *, invested AND NOT lag(invested, 1, false) OVER days AS buys,
        if(lag(invested) OVER days, open_price / lag(close_price) OVER days, 1) AS overnight,
        coalesce(lead(open_price) OVER days, close_price) AS next_price
    FROM tested
    WINDOW days AS (PARTITION BY ticker ORDER BY trade_day)
),
accounts AS (
    SELECT
        *, product(overnight * if(invested, close_price / open_price, 1)) OVER days AS equity,
        count(*) FILTER (buys) OVER days AS trade_no
    FROM steps
    WINDOW days AS (PARTITION BY ticker ORDER BY trade_day)
),
outcomes AS (
    SELECT
        *, equity / greatest(1, max(equity) OVER (PARTITION BY ticker ORDER BY trade_day)) - 1 AS drawdown,
        arg_max(next_price, trade_day) OVER (PARTITION BY ticker, trade_no, invested) AS sold_at
    FROM accounts
)
SELECT
    ticker, count(*) AS days, count(*) FILTER (buys) AS trades,
    count(*) FILTER (buys AND sold_at > open_price) AS winning_trades,
    arg_max(equity, trade_day) - 1 AS strategy_return,
    arg_max(close_price, trade_day) / arg_min(open_price, trade_day) - 1 AS hold_return, min(drawdown) AS max_drawdown
FROM outcomes
GROUP BY ticker
