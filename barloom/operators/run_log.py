"""Run status and health metrics from the scheduler's call log. Each run has one load step and one refresh step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from barloom.functions import to_agg_columns, to_column_map
from barloom.functions.dates import utc_day
from barloom.scaling.hot_keys import find_hot_keys
from barloom.scaling.series import SUM, Series, apply_per_series

# Success conditions for each step's calls.
_LOAD_SUCCEEDED = "(step_name = 'load' AND http_status IN (200, 201)) IS TRUE"
_REFRESH_SUCCEEDED = "(step_name = 'refresh' AND http_status = 200) IS TRUE"

# Aggregates over a run's calls. None are affected by duplicate log rows.
RUN_STEP_AGGS = {
    "load_ok": f"bool_or({_LOAD_SUCCEEDED})",
    "refresh_ok": f"bool_or({_REFRESH_SUCCEEDED})",
}
RUN_STATUS_EXPR = "CASE WHEN load_ok AND refresh_ok THEN 'completed' WHEN load_ok OR refresh_ok THEN 'partial' ELSE 'error' END"
STATUS_COUNT_AGGS = {
    f"{status}_runs": f"count_if(status = '{status}')"
    for status in ("completed", "partial", "error")
}

# Latency thresholds, in milliseconds, above which a service is degraded or unhealthy, respectively.
LATENCY_WARNING_MS = 2000
LATENCY_CRITICAL_MS = 5000

# Failure rate thresholds, in percent, above which a service is degraded or unhealthy, respectively.
FAILURE_WARNING_PCT = 1
FAILURE_CRITICAL_PCT = 50


def runs(calls: DataFrame) -> DataFrame:
    """Aggregate calls into one row per run, with the outcome of both steps and the run status."""
    return (
        calls.groupBy("run_id")
        .agg(
            *to_agg_columns(
                started_at="min(started_at)",
                calls="count(DISTINCT call_id)",
                **RUN_STEP_AGGS,
            )
        )
        .withColumns(to_column_map(status=RUN_STATUS_EXPR))
    )


def summary(calls: DataFrame) -> DataFrame:
    """Return one row with run counts by status, the latest run and the health status derived from it."""
    latest_run = "max(struct(started_at, run_id, status))"
    health = f"CASE WHEN count(*) = 0 THEN 'degraded' WHEN {latest_run}.status = 'error' THEN 'unhealthy' ELSE 'healthy' END"
    return runs(calls).agg(
        *to_agg_columns(
            runs_count="count(*)",
            **STATUS_COUNT_AGGS,
            last_run=f"{latest_run}.started_at",
            status=f"coalesce({latest_run}.status, 'initialized')",
            health=health,
        )
    )


def get_latest_errors(calls: DataFrame, limit: int) -> DataFrame:
    """Return the most recent calls with an error message, ranked newest first."""
    return (
        calls.filter("error_text IS NOT NULL")
        .select("call_id", "run_id", "step_name", "started_at", "error_text")
        .distinct()
        .orderBy(desc("started_at"), desc("call_id"))
        .limit(limit)
        .selectExpr(
            "row_number() OVER (ORDER BY started_at DESC, call_id DESC) AS recency", "*"
        )
    )


def summarize_latency(calls: DataFrame) -> DataFrame:
    """Compute failure counts, latency statistics and health status per step and day.

    Health is the worse of two statuses, one based on the failure rate and one on the median latency.
    Percentiles are exact. They are merged from counts per distinct millisecond value, not from individual calls.
    """
    health = (
        f"CASE WHEN median_ms <= {LATENCY_WARNING_MS} AND 100 * failed_calls <= {FAILURE_WARNING_PCT} * calls THEN 'healthy' "
        f"WHEN median_ms <= {LATENCY_CRITICAL_MS} AND 100 * failed_calls <= {FAILURE_CRITICAL_PCT} * calls THEN 'degraded' "
        "ELSE 'unhealthy' END"
    )
    return (
        _get_step_calls(calls)
        .withColumns(to_column_map(call_day=utc_day("started_at")))
        .groupBy("call_day", "step_name")
        .agg(
            *to_agg_columns(
                calls="count(*)",
                failed_calls="count_if(NOT succeeded)",
                slow_calls=f"count_if(duration_ms > {LATENCY_WARNING_MS})",
                median_ms="median(duration_ms)",
                p95_ms="percentile(duration_ms, 0.95D)",
                max_ms="max(duration_ms)",
            )
        )
        .withColumns(to_column_map(health=health))
    )


def find_outages(calls: DataFrame, min_failures: int) -> DataFrame:
    """Find each step's outages of at least ``min_failures`` consecutive failed calls, with their recovery times."""

    def aggregate_failure_streaks(series: Series) -> DataFrame:
        # Gaps and islands: consecutive failures and the success that ends them share the same prior success count.
        with_streak_id = series.running("successes", SUM, "int(succeeded)").derive(
            stretch="successes - int(succeeded)"
        )
        return with_streak_id.rows.groupBy("step_name", "stretch").agg(
            *to_agg_columns(
                first_call_id="min(struct(started_at, call_id)).call_id",
                started_at="min(started_at)",
                recovered_at="max(started_at) FILTER (WHERE succeeded)",
                failed_calls="count_if(NOT succeeded)",
            )
        )

    hot_keys = find_hot_keys(calls, ["step_name"])
    streaks = apply_per_series(
        _get_step_calls(calls),
        ["step_name"],
        ["started_at", "call_id"],
        aggregate_failure_streaks,
        hot_keys,
    )
    return streaks.filter(col("failed_calls") >= max(min_failures, 1)).drop("stretch")


def _get_step_calls(calls: DataFrame) -> DataFrame:
    """Return deduplicated load and refresh calls with a ``succeeded`` flag."""
    return (
        calls.filter("step_name IN ('load', 'refresh')")
        .selectExpr(
            "call_id",
            "step_name",
            "started_at",
            "duration_ms",
            f"{_LOAD_SUCCEEDED} OR {_REFRESH_SUCCEEDED} AS succeeded",
        )
        .distinct()
    )
