"""Streaming aggregation of key statistics per ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.feed import Feed
from barloom.operators.panels import compute_key_statistics
from barloom.sources.inputs import stream_table
from barloom.sources.outputs import Output
from barloom.sources.tables import Table
from barloom.streaming.runner import ON_DEMAND, Schedule, run_stream

_STATISTICS_SCHEMA = (
    "ticker string, last_time timestamp, last_close double, period_return double, period_high double, "
    "period_low double, avg_volume double, volatility double, data_points bigint"
)


def stream_stats_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = ON_DEMAND,
) -> DataFrame:
    """Update each ticker's statistics panel as bars arrive.

    This is a streaming aggregation: the state is one fixed-size row per ticker, regardless of its bar count.
    """
    output = Output(spark, output_dir, "stream_stats_panel")
    bars = Feed(
        stream_table(spark, data_dir, "raw_bars", schedule.files_per_batch)
    ).bars
    run_stream(
        compute_key_statistics(bars, ["ticker"], "record_id"),
        publish_changes,
        output,
        schedule,
        "update",
    )
    return get_statistics_table(output).read()


def get_statistics_table(output: Output) -> Table:
    """Return the statistics table, with one row per ticker."""
    return Table(
        output.spark, output.path("statistics"), _STATISTICS_SCHEMA, key=("ticker",)
    )


def publish_changes(changed: DataFrame, batch_no: int, output: Output) -> None:
    """Upsert statistics for the tickers changed in one micro-batch. A replay rewrites the same rows."""
    table = get_statistics_table(output)
    table.append(changed)
    table.compact()
