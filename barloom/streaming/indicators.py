"""Incremental updates of rolling indicators from new, late and corrected bars.

A late bar can affect any part of a ticker's history, so the history is stored in a table rather than in streaming
state. Each micro-batch recomputes a ticker only from its earliest changed bar. A small table of bar counts per
ticker and month determines how far back to read to fill the longest window preceding that bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from barloom.config import DEFAULT_CONFIG
from barloom.functions import to_agg_columns, to_column_map
from barloom.functions.dates import start_of_day, utc_day, utc_month
from barloom.operators.candles import deduplicate_bars
from barloom.operators.feed import BAR_KEY_COLUMNS, Feed
from barloom.operators.indicators import INDICATOR_INPUTS, with_indicators
from barloom.scaling.joins import fits_broadcast, lookup_join
from barloom.scaling.scratch import checkpoint
from barloom.scaling.series import apply_per_series
from barloom.sources.inputs import stream_table
from barloom.sources.outputs import Output
from barloom.sources.schemas import to_ddl
from barloom.sources.tables import Table
from barloom.streaming.runner import ON_DEMAND, Schedule, run_stream

LIVE_INDICATORS = ["ma_7", "ma_30", "volatility_7", "volatility_30", "rsi_14"]

_INDICATOR_SCHEMA = (
    "ticker string, bar_time timestamp, record_id bigint, close_price double, volume bigint, daily_return double, "
    f"{to_ddl(dict.fromkeys(LIVE_INDICATORS, 'double'))}, bar_year int"
)
_COUNTS_SCHEMA = "ticker string, month date, bars bigint"


def stream_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = ON_DEMAND,
) -> DataFrame:
    """Maintain a live table of moving averages, volatility and RSI, with one row per ticker and bar time.

    A late or corrected bar is upserted at its event time, and indicators for subsequent bars are recomputed.
    """
    output = Output(spark, output_dir, "stream_indicators")
    bars = Feed(
        stream_table(spark, data_dir, "raw_bars", schedule.files_per_batch)
    ).bars
    run_stream(
        bars.select(*BAR_KEY_COLUMNS, *INDICATOR_INPUTS),
        update_indicators,
        output,
        schedule,
    )
    return (
        get_indicator_table(output)
        .read()
        .selectExpr("ticker", "bar_time", "record_id", *LIVE_INDICATORS)
    )


def get_indicator_table(output: Output) -> Table:
    """Return the table of indicators and their inputs, with one row per ticker and bar time."""
    key_columns = ("bar_year", "ticker", "bar_time")
    return Table(
        output.spark,
        output.path("indicators"),
        _INDICATOR_SCHEMA,
        "bar_year",
        key_columns,
        sort_by=key_columns,
    )


def update_indicators(arrivals: DataFrame, batch_no: int, output: Output) -> None:
    """Upsert the indicator rows affected by one micro-batch.

    Bar counts are written last. If an interruption leaves them too low, the replay just reads more history.
    """
    indicator_table = get_indicator_table(output)
    counts_table = Table(
        output.spark, output.path("bar_counts"), _COUNTS_SCHEMA, key=("ticker", "month")
    )
    stored_bar_count = (
        counts_table.read().selectExpr("coalesce(sum(bars), 0)").first()[0]
    )
    min_bar_count = DEFAULT_CONFIG.short_period + 1
    # Until the table as a whole has enough bars for indicators, any new bar can enable them for other tickers.
    is_warming_up = stored_bar_count < min_bar_count
    if is_warming_up:
        bars = arrivals.unionByName(
            indicator_table.read().select(arrivals.columns)
        ).withColumns(to_column_map(is_affected="true"))
    else:
        bars = _with_stored_context(arrivals, indicator_table, counts_table.read())
    deduplicated_df = checkpoint(deduplicate_bars(bars))
    bar_count = (
        deduplicated_df.limit(min_bar_count).count()
        if is_warming_up
        else stored_bar_count
    )
    recomputed_df = apply_per_series(
        deduplicated_df,
        ["ticker"],
        ["bar_time"],
        lambda series: with_indicators(series, bar_count).rows.filter("is_affected"),
    )
    indicator_table.append(
        recomputed_df.withColumns(
            to_column_map(bar_year=f"year({utc_day('bar_time')})")
        )
    )
    by_ticker_month = deduplicated_df.withColumns(
        to_column_map(month=utc_month("bar_time"))
    ).groupBy("ticker", "month")
    counts_table.append(by_ticker_month.agg(*to_agg_columns(bars="count(*)")))
    indicator_table.compact()
    counts_table.compact()


def _with_stored_context(
    arrivals: DataFrame, indicator_table: Table, bar_counts: DataFrame
) -> DataFrame:
    """Union incoming bars with the stored bars they affect or need for lookback, read in whole months.

    A ticker with too few bars before its first change is read and rewritten in full, because it may now have
    enough history for its early bars to get indicators.
    """
    changes = arrivals.groupBy("ticker").agg(
        *to_agg_columns(changed_from="min(bar_time)")
    )
    lookback_start_expr = (
        f"max(month) FILTER (WHERE bars_since > {DEFAULT_CONFIG.lookback})"
    )
    lookback_df = (
        bar_counts.join(changes, "ticker")
        .filter(f"month < {utc_month('changed_from')}")
        .withColumns(
            to_column_map(
                bars_since="sum(bars) OVER (PARTITION BY ticker ORDER BY month DESC)"
            )
        )
        .groupBy("ticker")
        .agg(*to_agg_columns(enough_from=lookback_start_expr, stored_from="min(month)"))
    )
    bounds_df = checkpoint(
        changes.join(lookback_df, "ticker", "left").selectExpr(
            "ticker",
            f"coalesce(enough_from, stored_from, {utc_month('changed_from')}) AS read_from",
            "IF(enough_from IS NULL, NULL, changed_from) AS write_from",
        )
    )
    can_broadcast = fits_broadcast(bounds_df)
    # Filter each year partition to the ticker range that needs it, so a thinly traded ticker adds little to the scan.
    by_year = (
        bar_counts.join(bounds_df, "ticker")
        .filter("month >= read_from")
        .groupBy(F.year("month"))
    )
    scan_predicate = lit(False)
    for year, min_ticker, max_ticker in by_year.agg(
        F.min("ticker"), F.max("ticker")
    ).collect():
        scan_predicate |= (col("bar_year") == year) & col("ticker").between(
            min_ticker, max_ticker
        )

    def filter_to_read_range(stored_df: DataFrame) -> DataFrame:
        pruned_df = lookup_join(
            stored_df.filter(scan_predicate),
            bounds_df,
            ["ticker"],
            "inner",
            can_broadcast,
        )
        return pruned_df.filter(f"bar_time >= {start_of_day('read_from')}")

    bars = arrivals.unionByName(
        indicator_table.read(filter_to_read_range).select(arrivals.columns)
    )
    bars_with_bounds = lookup_join(bars, bounds_df, ["ticker"], small=can_broadcast)
    return bars_with_bounds.selectExpr(
        *bars.columns, "(bar_time < write_from) IS NOT TRUE AS is_affected"
    )
