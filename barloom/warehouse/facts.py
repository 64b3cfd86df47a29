"""Fact table measures: prices and indicators at the grain of ticker, day and period code."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions import to_column_map
from barloom.functions.dates import utc_day
from barloom.functions.numbers import to_fixed_point
from barloom.operators.feed import BAR_KEY_COLUMNS, Feed
from barloom.operators.indicators import apply_with_indicators
from barloom.scaling.numbering import first_per_key
from barloom.scaling.series import Series
from barloom.sources.inputs import FACT_PARTITION
from barloom.sources.schemas import PRICES, STORED_PRICE_TYPE

FACT_KEY = ["ticker_key", "date_key", "time_key"]

# Indicator columns of the fact table and their storage types.
FACT_INDICATORS = {
    "ma_7": STORED_PRICE_TYPE,
    "ma_30": STORED_PRICE_TYPE,
    "rsi": "decimal(5,2)",
    "daily_return": "decimal(8,4)",
    "volatility": "decimal(8,4)",
}
OHLCV_COLUMNS = [*PRICES, "volume"]
MEASURES = [*OHLCV_COLUMNS, *FACT_INDICATORS]

# Reports show indicators as doubles.
REPORTED_MEASURES = [
    *OHLCV_COLUMNS,
    *(f"double({name}) AS {name}" for name in FACT_INDICATORS),
]

# decimal(12,4) overflows at 1e8 and decimal(8,4) at 1e4. Checking the high price is enough, because no other price
# of a valid bar exceeds it.
PRICES_IN_RANGE = "high_price < 1e8"
BAR_IN_RANGE = f"{PRICES_IN_RANGE} AND coalesce(daily_return, 0D) < 1e4"
MEASURES_IN_RANGE = f"{BAR_IN_RANGE} AND greatest(ma_7, ma_30, 0D) < 1e8 AND coalesce(volatility, 0D) < 1e4"


def with_fact_indicators(indicators: Series) -> DataFrame:
    """Derive the ``FACT_INDICATORS``. The warehouse treats an indicator of 0 as missing and stores it as null."""
    return indicators.derive(
        ma_7="nullif(ma_7, 0D)",
        ma_30="nullif(ma_30, 0D)",
        rsi="round(nullif(rsi_14, 0D), 2)",
        daily_return="nullif(daily_return, 0D)",
        volatility="nullif(volatility_7, 0D)",
    ).rows


def compute_daily_measures(feed: Feed) -> DataFrame:
    """Compute the ``MEASURES`` for the first in-range bar per ticker and ``trade_day``, and for all out-of-range bars.

    ``fits`` flags the in-range bars. The day's other bars produce no facts, but still count in the rolling windows.
    """

    def select_first_bar_per_day(series: Series) -> DataFrame:
        measures_df = with_fact_indicators(series).withColumns(
            to_column_map(trade_day=utc_day("bar_time"), fits=MEASURES_IN_RANGE)
        )
        # Out-of-range bars are also keyed by record_id, so deduplication keeps all of them.
        deduplicated_df = first_per_key(
            measures_df,
            ["ticker", "trade_day", "IF(fits, NULL, record_id)"],
            "bar_time, record_id",
        )
        return deduplicated_df.select(*BAR_KEY_COLUMNS, "trade_day", *MEASURES, "fits")

    return apply_with_indicators(feed, select_first_bar_per_day, PRICES)


def with_stored_types(df: DataFrame) -> DataFrame:
    """Cast any price and indicator columns to their decimal storage types; values that overflow become null.

    Values are already rounded to four decimal places. Casting via a scaled integer is exact, and several times
    faster than Spark's double-to-decimal cast, which goes through a string.
    """
    stored_types = {**dict.fromkeys(PRICES, STORED_PRICE_TYPE), **FACT_INDICATORS}
    cast_exprs = {
        name: f"try_cast(try_cast({to_fixed_point(name)} AS BIGINT) * 0.0001BD AS {stored_type})"
        for name, stored_type in stored_types.items()
        if name in df.columns
    }
    return df.withColumns(to_column_map(**cast_exprs))


def with_partition(facts: DataFrame) -> DataFrame:
    """Add the month partition column, as ``yyyyMM``. Null or out-of-range date keys go to partition 0."""
    month_expr = "IF(date_key BETWEEN 0 AND 99991231, int(date_key DIV 100), 0)"
    return facts.withColumns(to_column_map(**{FACT_PARTITION: month_expr}))


def repartition_by_month(facts: DataFrame) -> DataFrame:
    """Rebalance facts for writing, so a large month is split across tasks and a small one produces a single file."""
    return with_partition(facts).hint("rebalance", FACT_PARTITION)
