"""Jobs that report on the scheduler's call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import run_log
from barloom.sources.inputs import read_table


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's status: ``completed`` if load and refresh succeeded, ``partial`` if one did, else ``error``."""
    return run_log.runs(read_table(spark, data_dir, "scheduler_calls"))


def scheduler_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scheduler health in one row, with run counts by status and the latest run."""
    return run_log.summary(read_table(spark, data_dir, "scheduler_calls"))


def recent_errors(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the latest error messages in the call log, untruncated, for troubleshooting failed runs."""
    return run_log.get_latest_errors(
        read_table(spark, data_dir, "scheduler_calls"), limit
    )


def service_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily health of the load and refresh services, based on failures and latency."""
    return run_log.summarize_latency(read_table(spark, data_dir, "scheduler_calls"))


def service_outages(
    spark: SparkSession, data_dir: str, min_failures: int = 2
) -> DataFrame:
    """List service outages (periods of consecutive failed calls) with their recovery times."""
    return run_log.find_outages(
        read_table(spark, data_dir, "scheduler_calls"), min_failures
    )
