"""Jobs that validate and monitor the raw feed of bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import cleaning, feed_quality
from barloom.sources.inputs import read_table
from barloom.sources.outputs import Output


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that pass validation, with normalized tickers, timestamps and prices.

    This is the input to every metric. Bars are not deduplicated.
    """
    return cleaning.clean(read_table(spark, data_dir, "raw_bars"))


def clean_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the records that ``clean_bars`` rejects, so that they can be inspected and resubmitted.

    The ``quarantine`` table stores all raw fields and the first failed rule; the report counts rejects by reason.
    """
    output = Output(spark, output_dir, "clean_rejects")
    quarantine = output.publish(
        "quarantine",
        cleaning.get_rejected_records(read_table(spark, data_dir, "raw_bars")),
    )
    output.report(rejected=dict(quarantine.groupBy("reason").count().collect()))
    return quarantine.select("record_id", "batch_id", "ticker", "bar_date", "reason")


def clean_counts_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records received, accepted, and rejected by each rule, per batch.

    A batch whose records are all rejected has the status ``no_valid_records``, which indicates a broken source.
    """
    return cleaning.count_by_batch(read_table(spark, data_dir, "raw_bars"))


def clean_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the feed each cleaning rule rejects, with a sample record per rule."""
    return cleaning.count_by_reject_reason(read_table(spark, data_dir, "raw_bars"))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag of bars by month, to size the lookback window for correction loads."""
    return feed_quality.compute_arrival_lag(
        cleaning.clean(read_table(spark, data_dir, "raw_bars"), ("received_at",))
    )


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish duplicates from corrections among bars that were received more than once.

    Returns one row per ticker and bar time. ``variants`` greater than 1 means that the source revised its values.
    """
    return feed_quality.find_revisions(
        cleaning.clean(
            read_table(spark, data_dir, "raw_bars"), ("record_id", "received_at")
        )
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per raw field and arrival month, to detect a source that stops sending a field.

    Blank strings, NaN and infinities are counted as unusable, separately from nulls.
    """
    return feed_quality.compute_completeness(read_table(spark, data_dir, "raw_bars"))
