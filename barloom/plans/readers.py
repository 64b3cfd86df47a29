"""Shared readers for the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.errors import MissingTableError
from barloom.operators.extraction import filter_by_symbols
from barloom.operators.feed import Feed
from barloom.operators.requests import explode_requested_symbols
from barloom.scaling.concurrency import run_concurrently
from barloom.sources.inputs import read_table
from barloom.warehouse.dimensions import get_companies_from_profiles


def read_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Read all of ``raw_bars`` as a single batch."""
    return Feed(read_table(spark, data_dir, "raw_bars"))


def read_companies(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read company attributes from the latest vendor profiles, or return ``None`` if the table is missing."""
    try:
        return get_companies_from_profiles(
            read_table(spark, data_dir, "vendor_profiles")
        )
    except MissingTableError:
        return None


def read_requested_history(
    spark: SparkSession, data_dir: str, requests: DataFrame
) -> DataFrame:
    """Read the full ``vendor_history`` of every requested symbol."""
    return filter_by_symbols(
        read_table(spark, data_dir, "vendor_history"),
        explode_requested_symbols(requests),
    )


def read_vendor_tables(
    spark: SparkSession, data_dir: str, work_items: DataFrame
) -> list[DataFrame]:
    """Read ``vendor_history`` and ``vendor_profiles``, filtered to the symbols in ``work_items``."""
    return run_concurrently(
        spark,
        lambda: filter_by_symbols(
            read_table(spark, data_dir, "vendor_history"), work_items
        ),
        lambda: filter_by_symbols(
            read_table(spark, data_dir, "vendor_profiles"), work_items
        ),
    )
