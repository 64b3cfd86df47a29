"""SCD Type 2 company history, maintained from a stream of profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.scaling.joins import lookup_join
from barloom.sources.inputs import stream_table
from barloom.sources.outputs import Output
from barloom.sources.tables import Table
from barloom.streaming.runner import ON_DEMAND, Schedule, run_stream
from barloom.warehouse.store import Warehouse
from barloom.warehouse.ticker_history import (
    TRACKED_COLUMNS,
    VALIDITY_COLUMNS,
    build_snapshots,
    get_latest_daily_snapshots,
    build_version_history,
)

_TRACKED_SCHEMA = (
    "company_name string, sector string, industry string, market_cap bigint"
)
_SNAPSHOT_SCHEMA = f"ticker_symbol string, effective_date date, fetched_at timestamp, snapshot_id bigint, {_TRACKED_SCHEMA}"


def stream_ticker_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = ON_DEMAND,
) -> DataFrame:
    """Maintain each company's version history from profiles that may arrive out of order.

    A late snapshot can split or shift earlier versions; each symbol always has exactly one current row. Versions
    are written to ``dim_ticker``, so warehouse loads and reports can run against ``output_dir``.
    """
    output = Output(spark, output_dir, "stream_ticker_history")
    snapshots = build_snapshots(
        stream_table(spark, data_dir, "vendor_profiles", schedule.files_per_batch)
    )
    run_stream(snapshots, merge_snapshots, output, schedule)
    return (
        Warehouse(spark, output.folder)
        .tickers.read()
        .select("ticker_symbol", "version_no", *TRACKED_COLUMNS, *VALIDITY_COLUMNS)
    )


def merge_snapshots(snapshots: DataFrame, batch_no: int, output: Output) -> None:
    """Rebuild the version history of the symbols in one micro-batch.

    Unchanged snapshots are stored too, because a late-arriving earlier snapshot can turn them into changes.
    """
    snapshot_table = Table(
        output.spark, output.path("daily_snapshots"), _SNAPSHOT_SCHEMA
    )
    new_snapshots = snapshot_table.append(
        get_latest_daily_snapshots(snapshots), once_as=f"batch{batch_no}"
    )
    history = lookup_join(
        snapshot_table.read(),
        new_snapshots.select("ticker_symbol"),
        ["ticker_symbol"],
        "left_semi",
    )
    warehouse = Warehouse(output.spark, output.folder)
    warehouse.replace_versions(build_version_history(history))
    snapshot_table.compact()
    warehouse.tickers.compact()
