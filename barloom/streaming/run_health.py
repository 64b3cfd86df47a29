"""Streaming hourly run counts from the scheduler's call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.functions import to_agg_columns, to_column_map
from barloom.functions.dates import utc_day, utc_hour
from barloom.operators.run_log import RUN_STATUS_EXPR, RUN_STEP_AGGS, STATUS_COUNT_AGGS
from barloom.sources.inputs import stream_table
from barloom.sources.outputs import Output
from barloom.sources.schemas import to_ddl
from barloom.sources.tables import Table
from barloom.streaming.runner import ON_DEMAND, Schedule, run_stream


def stream_run_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = ON_DEMAND,
) -> DataFrame:
    """Maintain hourly counts of completed, partial and failed runs; a late call can change a run's hour or status.

    For each run, the streaming state holds the outcome of both steps and the hours of its calls.
    """
    output = Output(spark, output_dir, "stream_run_health")
    calls = stream_table(spark, data_dir, "scheduler_calls", schedule.files_per_batch)
    runs = calls.groupBy("run_id").agg(
        *to_agg_columns(hours=f"collect_set({utc_hour('started_at')})", **RUN_STEP_AGGS)
    )
    run_stream(runs, recount_hours, output, schedule, "update")
    return get_hourly_table(output).read().filter("runs > 0")


def get_hourly_table(output: Output) -> Table:
    """Return the table of hourly run counts. An hour whose runs were all reassigned keeps a row of zeros."""
    counts_ddl = to_ddl(dict.fromkeys(["runs", *STATUS_COUNT_AGGS], "bigint"))
    return Table(
        output.spark,
        output.path("hourly_runs"),
        f"hour_start timestamp, {counts_ddl}",
        key=("hour_start",),
    )


def recount_hours(changed_runs: DataFrame, batch_no: int, output: Output) -> None:
    """Upsert the changed runs, then recompute the counts from the earliest affected hour.

    A run has a row for each of its hours, but a status only in the earliest. This retracts it from its previous
    hour without reading its earlier state, so a replay produces the same counts.
    """
    runs_table = Table(
        output.spark,
        output.path("runs"),
        "run_id bigint, hour_start timestamp, status string, run_year int",
        "run_year",
        key=("run_year", "hour_start", "run_id"),
    )
    status_expr = f"IF(hour_start = array_min(hours), {RUN_STATUS_EXPR}, NULL)"
    run_hours = changed_runs.selectExpr(
        "*", "explode(hours) AS hour_start"
    ).withColumns(
        to_column_map(status=status_expr, run_year=f"year({utc_day('hour_start')})")
    )
    min_year, min_epoch_seconds = (
        runs_table.append(run_hours)
        .selectExpr("min(run_year)", "min(unix_seconds(hour_start))")
        .first()
    )
    if min_year is None:
        return
    affected_df = runs_table.read(
        lambda df: df.filter(
            f"run_year >= {min_year} AND hour_start >= timestamp_seconds({min_epoch_seconds})"
        )
    )
    hourly_table = get_hourly_table(output)
    hourly_table.append(
        affected_df.groupBy("hour_start").agg(
            *to_agg_columns(runs="count(status)", **STATUS_COUNT_AGGS)
        )
    )
    runs_table.compact()
    hourly_table.compact()
