WITH bars AS ({{corrected_bars}}),
sessions AS (
    SELECT
        ticker, bar_time::DATE AS trade_day,
        CASE
            WHEN bar_time::TIME < TIME '09:30' THEN 'pre_market'
            WHEN bar_time::TIME < TIME '17:00' THEN 'regular'
            ELSE 'after_hours'
        END AS trading_session,
        count(*) AS bars, sum(volume)::BIGINT AS volume,
        sum(typical_price * volume) / nullif(sum(volume), 0) AS avg_price
    FROM bars JOIN ({{per_bar_metrics}}) USING (record_id)
    WHERE bar_time::TIME > TIME '00:00'
    GROUP BY ticker, trade_day, trading_session
)
SELECT *, volume / nullif(sum(volume) OVER (PARTITION BY ticker, trade_day), 0) AS volume_share FROM sessions
