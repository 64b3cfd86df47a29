"""Data quality metrics for the raw feed: completeness, revisions and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions import to_agg_columns, to_select_exprs, to_column_map
from barloom.functions.dates import utc_day, utc_month
from barloom.functions.numbers import is_finite
from barloom.functions.text import strip
from barloom.sources.schemas import PRICES

_DELIVERY_COLUMNS = ("record_id", "batch_id", "received_at")

# Maps each late-arrival metric to its threshold in days (exclusive).
LATE_AFTER_DAYS = {"over_a_day_late": 1, "over_a_week_late": 7, "over_a_month_late": 30}


def find_revisions(bars: DataFrame) -> DataFrame:
    """Return bars received more than once, with their number of distinct versions. Requires ``received_at``."""
    return (
        bars.groupBy("ticker", "bar_time")
        .agg(
            *to_agg_columns(
                deliveries="count(*)",
                variants=f"count(DISTINCT {', '.join(PRICES)}, volume)",
                first_close="min_by(close_price, record_id)",
                last_close="max_by(close_price, record_id)",
                first_received="min_by(received_at, record_id)",
                last_received="max_by(received_at, record_id)",
            )
        )
        .filter("deliveries > 1")
    )


def compute_completeness(records: DataFrame) -> DataFrame:
    """Count null and invalid values per field and arrival month.

    All fields are counted in a single aggregation, and only the monthly totals are unpivoted to one row per field.
    """
    count_structs = [
        f"struct('{name}' AS field, count(*) AS records, count(*) - count({name}) AS null_values, "
        f"{_count_invalid(name, data_type)} AS unusable_values)"
        for name, data_type in records.dtypes
        if name not in _DELIVERY_COLUMNS
    ]
    return (
        records.withColumns(to_column_map(month_start=utc_month("received_at")))
        .groupBy("month_start")
        .agg(*to_agg_columns(counts=f"array({', '.join(count_structs)})"))
        .selectExpr("month_start", "inline(counts)")
        .withColumns(
            to_column_map(
                complete_share="(records - null_values - unusable_values) / records"
            )
        )
    )


def compute_arrival_lag(bars: DataFrame) -> DataFrame:
    """Aggregate the lag in days from trade date to arrival, per arrival month. Requires ``received_at``."""
    delay = f"datediff({utc_day('received_at')}, {utc_day('bar_time')})"
    late_counts = {
        name: f"count_if(delay > {days})" for name, days in LATE_AFTER_DAYS.items()
    }
    return (
        bars.selectExpr(
            *to_select_exprs(month_start=utc_month("received_at"), delay=delay)
        )
        .groupBy("month_start")
        .agg(
            *to_agg_columns(
                bars="count(*)",
                **late_counts,
                mean_delay_days="avg(delay)",
                max_delay_days="max(delay)",
            )
        )
    )


def _count_invalid(column: str, data_type: str) -> str:
    if data_type == "string":
        return f"count_if({strip(column)} = '')"
    if data_type == "double":
        return f"count_if(NOT {is_finite(column)})"
    return "0L"
