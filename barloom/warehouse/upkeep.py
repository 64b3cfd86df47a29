"""Data quality checks and repairs for issues the fact table doesn't prevent: orphan keys, duplicates, gaps and bad indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from barloom.functions import to_agg_columns, to_select_exprs
from barloom.operators.bar_metrics import with_daily_return
from barloom.operators.cleaning import clean_quotes
from barloom.operators.indicators import with_indicators
from barloom.operators.periods import PERIOD_CODES, explode_latest_periods
from barloom.scaling.joins import lookup_join
from barloom.scaling.scratch import checkpoint
from barloom.scaling.series import Series
from barloom.sources.schemas import PRICES
from barloom.warehouse.facts import (
    FACT_INDICATORS,
    FACT_KEY,
    OHLCV_COLUMNS,
    with_fact_indicators,
    with_stored_types,
)
from barloom.warehouse.star import join_dates, join_tickers, join_times

# Aggregations that select the prices (as doubles) and volume of the fact with the lowest ID.
_FIRST_FACT_AGGS = {
    **{price: f"double(min_by({price}, fact_id))" for price in PRICES},
    "volume": "min_by(volume, fact_id)",
}


def find_orphan_keys(
    facts: DataFrame, tickers: DataFrame, dates: DataFrame, times: DataFrame
) -> DataFrame:
    """Return one row per fact and foreign key with no matching dimension row, in a single pass over the facts."""
    joined = join_tickers(
        join_times(join_dates(facts, dates, "left"), times, "left"), tickers, how="left"
    )
    checks_expr = (
        "stack(3, 'ticker', ticker_key, ticker_symbol IS NULL, 'date', date_key, full_date IS NULL, "
        "'time', time_key, period_code IS NULL) AS (dimension, missing_key, broken)"
    )
    return joined.selectExpr("fact_id", checks_expr).filter("broken").drop("broken")


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Keep the earliest-written fact per ticker, date and time key, counting its duplicates in ``copies_removed``."""
    value_cols = [name for name in facts.columns if name not in FACT_KEY]
    earliest_expr = (
        f"min_by(struct({', '.join(value_cols)}), struct(created_at, fact_id))"
    )
    deduped = facts.groupBy(*FACT_KEY).agg(
        *to_agg_columns(kept=earliest_expr, copies_removed="count(*) - 1")
    )
    return deduped.selectExpr(*FACT_KEY, "kept.*", "copies_removed")


def compute_indicators_from_history(
    facts: DataFrame, tickers: DataFrame, dates: DataFrame, times: DataFrame
) -> DataFrame:
    """Compute indicators from the stored daily history per symbol and period code, across all ticker versions."""
    series_key = ["ticker_symbol", "period_code"]
    daily_bars = (
        join_tickers(join_times(join_dates(facts, dates), times), tickers)
        .groupBy(*series_key, "full_date")
        .agg(*to_agg_columns(fact_id="min(fact_id)", **_FIRST_FACT_AGGS))
    )
    series = Series.bounded(with_daily_return(daily_bars), series_key, ["full_date"])
    return with_fact_indicators(with_indicators(series)).selectExpr(
        "fact_id", *series_key, "full_date", *FACT_INDICATORS
    )


def with_backfill(facts: DataFrame, indicators: DataFrame) -> DataFrame:
    """Replace the indicators of all facts, using null where a value is missing or out of range for its storage type."""
    typed_indicators = with_stored_types(indicators.select("fact_id", *FACT_INDICATORS))
    return facts.drop(*FACT_INDICATORS).join(typed_indicators, "fact_id", "left")


def find_gaps(facts: DataFrame, tickers: DataFrame, dates: DataFrame) -> DataFrame:
    """Find the ranges of missing trading days between each symbol's first and last stored date.

    Gaps are detected by comparing the day numbers of consecutive facts, which avoids enumerating missing days.
    """
    order_by_date = "ORDER BY full_date"
    calendar = (
        dates.select("full_date")
        .distinct()
        .selectExpr(
            "full_date",
            *to_select_exprs(
                day_no=f"row_number() OVER ({order_by_date})",
                day_before=f"lag(full_date) OVER ({order_by_date})",
                day_after=f"lead(full_date) OVER ({order_by_date})",
            ),
        )
    )
    symbol_window = f"PARTITION BY ticker_symbol {order_by_date}"
    return (
        join_tickers(join_dates(facts, dates), tickers)
        .select("ticker_symbol", "full_date")
        .distinct()
        .join(broadcast(calendar), "full_date")
        .selectExpr(
            "ticker_symbol",
            *to_select_exprs(
                gap_start=f"lag(day_after) OVER ({symbol_window})",
                gap_end="day_before",
                missing_days=f"day_no - lag(day_no) OVER ({symbol_window}) - 1L",
            ),
        )
        .filter("missing_days > 0")
    )


def find_stale_symbols(
    history: DataFrame, facts: DataFrame, tickers: DataFrame, dates: DataFrame
) -> DataFrame:
    """Find the warehouse symbols that have valid vendor quotes after their last stored date.

    ``period_code`` is the first period that covers all missing quotes, or null if no lookback is long enough.
    """
    facts_by_symbol = join_tickers(join_dates(facts, dates), tickers).groupBy(
        col("ticker_symbol").alias("symbol")
    )
    latest_dates = checkpoint(
        facts_by_symbol.agg(*to_agg_columns(stored_until="max(full_date)"))
    )
    stale_symbols = checkpoint(
        lookup_join(clean_quotes(history), latest_dates, ["symbol"], "inner")
        .filter("trade_date > stored_until")
        .groupBy("symbol", "stored_until")
        .agg(
            *to_agg_columns(
                first_missing="min(trade_date)",
                last_missing="max(trade_date)",
                missing_days="count(DISTINCT trade_date)",
            )
        )
    )
    first_period_expr = (
        f"min_by(period_code, array_position(array{tuple(PERIOD_CODES)}, period_code))"
    )
    periods = explode_latest_periods(
        stale_symbols.selectExpr("symbol", "first_missing AS trade_date"), history
    )
    return stale_symbols.join(
        periods.groupBy("symbol").agg(*to_agg_columns(period_code=first_period_expr)),
        "symbol",
        "left",
    )


def reconcile(
    history: DataFrame, facts: DataFrame, tickers: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compare vendor and warehouse data, counting each symbol's trading days that match, differ or exist on one side only."""
    ohlcv_struct = f"struct({', '.join(OHLCV_COLUMNS)})"
    vendor_bars = (
        clean_quotes(history)
        .join(
            broadcast(dates.selectExpr("full_date AS trade_date")),
            "trade_date",
            "left_semi",
        )
        .groupBy("ticker", "trade_date")
        .agg(
            *to_agg_columns(
                **{name: f"max_by({name}, quote_id)" for name in OHLCV_COLUMNS}
            )
        )
        .selectExpr("ticker AS symbol", "trade_date", f"{ohlcv_struct} AS vendor")
    )
    warehouse_bars = (
        join_tickers(join_dates(facts, dates), tickers)
        .groupBy("ticker_symbol", "full_date")
        .agg(*to_agg_columns(**_FIRST_FACT_AGGS))
        .selectExpr(
            "ticker_symbol AS symbol",
            "full_date AS trade_date",
            f"{ohlcv_struct} AS stored",
        )
    )
    return (
        vendor_bars.join(warehouse_bars, ["symbol", "trade_date"], "full")
        .groupBy("symbol")
        .agg(
            *to_agg_columns(
                matching_days="count_if(vendor = stored)",
                differing_days="count_if(vendor <> stored)",
                vendor_only_days="count_if(stored IS NULL)",
                stored_only_days="count_if(vendor IS NULL)",
            )
        )
    )
