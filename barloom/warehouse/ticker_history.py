"""Build, audit and query the SCD Type 2 history of the ticker dimension.

A version is valid from its ``effective_date`` (inclusive) to its ``end_date`` (exclusive).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barloom.functions import to_agg_columns, to_column_map
from barloom.functions.dates import utc_day
from barloom.operators.extraction import LATEST_SNAPSHOT_ORDER
from barloom.scaling.joins import fan_out_join, lookup_join
from barloom.scaling.numbering import first_per_key, number_rows
from barloom.scaling.scratch import checkpoint, checkpoint_all
from barloom.scaling.series import Series, apply_per_series
from barloom.warehouse.dimensions import get_max_key

# A change in any of these columns creates a new version.
TRACKED_COLUMNS = ["company_name", "sector", "industry", "market_cap"]
VALIDITY_COLUMNS = ["effective_date", "end_date", "is_current"]

_TRACKED_STRUCT = f"struct({', '.join(TRACKED_COLUMNS)})"
_VERSION_WINDOW = "PARTITION BY ticker_symbol ORDER BY effective_date"


def build_snapshots(profiles: DataFrame) -> DataFrame:
    """Select the tracked attributes of each profile, using its UTC fetch date as the effective date."""
    return profiles.selectExpr(
        "symbol AS ticker_symbol",
        f"{utc_day('fetched_at')} AS effective_date",
        "fetched_at",
        "snapshot_id",
        *TRACKED_COLUMNS,
    )


def get_latest_daily_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per symbol and day, which bounds the rows per symbol in downstream steps."""
    return first_per_key(
        snapshots, ["ticker_symbol", "effective_date"], LATEST_SNAPSHOT_ORDER
    )


def build_version_history(snapshots: DataFrame) -> DataFrame:
    """Build the full SCD Type 2 history from snapshots."""
    return _build_versions(
        get_latest_daily_snapshots(snapshots), state_before="NULL", versions_before="0"
    )


def compute_scd2_changes(tickers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the dimension rows to insert or close for the given profiles, with the change type in ``change``.

    Existing history is never rewritten: only snapshots newer than a symbol's latest stored version are applied.
    """
    current_versions = first_per_key(
        tickers.filter("is_current"),
        ["ticker_symbol"],
        "effective_date DESC, ticker_key",
    )
    version_stats = tickers.groupBy("ticker_symbol").agg(
        *to_agg_columns(
            stored_until="max(effective_date)", stored_versions="max(version_no)"
        )
    )
    new_snapshots = (
        get_latest_daily_snapshots(build_snapshots(profiles))
        .join(version_stats, "ticker_symbol", "left")
        .filter("stored_until IS NULL OR effective_date > stored_until")
        .join(
            current_versions.selectExpr(
                "ticker_symbol", f"{_TRACKED_STRUCT} AS stored_state"
            ),
            "ticker_symbol",
            "left",
        )
    )
    new_versions = _build_versions(
        new_snapshots,
        state_before="stored_state",
        versions_before="coalesce(stored_versions, 0)",
    )
    staged_inserts = new_versions.withColumns(
        to_column_map(created_at="current_timestamp()", change="'inserted'")
    )
    inserts, _ = number_rows(
        staged_inserts, "ticker_key", get_max_key(tickers, "ticker_key") + 1
    )
    end_dates = inserts.groupBy("ticker_symbol").agg(
        *to_agg_columns(end_date="min(effective_date)")
    )
    closed_versions = current_versions.drop("end_date").join(end_dates, "ticker_symbol")
    return inserts.unionByName(
        closed_versions.withColumns(
            to_column_map(is_current="false", change="'closed'")
        )
    )


def apply_changes(tickers: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the full dimension after upserting the output of ``compute_scd2_changes``."""
    return tickers.join(changes, "ticker_key", "left_anti").unionByName(
        changes.drop("change")
    )


def audit_versions(tickers: DataFrame) -> DataFrame:
    """Count each symbol's current rows, and the overlaps, gaps and sector changes between consecutive versions."""

    def compute_audit_counts(series: Series) -> DataFrame:
        lagged = series.rolling(
            1, {"prior": f"lag(struct(end_date, sector)) OVER {series.window()}"}
        )
        return lagged.rows.groupBy("ticker_symbol").agg(
            *to_agg_columns(
                versions="count(*)",
                current_rows="count_if(is_current)",
                overlap_count="count_if(prior IS NOT NULL AND (prior.end_date <= effective_date) IS NOT TRUE)",
                hole_count="count_if(prior.end_date < effective_date)",
                sector_changes="count_if(prior IS NOT NULL AND prior.sector IS DISTINCT FROM sector)",
            )
        )

    audit_counts = apply_per_series(
        tickers,
        ["ticker_symbol"],
        ["effective_date", "version_no", "ticker_key"],
        compute_audit_counts,
    )
    return audit_counts.withColumns(
        to_column_map(is_sound="current_rows = 1 AND overlap_count + hole_count = 0")
    )


def with_effective_version(
    facts: DataFrame, tickers: DataFrame, dates: DataFrame
) -> DataFrame:
    """Add ``version``, the dimension row valid for the fact's ``ticker_symbol`` as of its ``full_date``.

    Overlapping versions are resolved into disjoint intervals before the point-in-time join. Each fact then
    matches at most one interval for its symbol and year, which avoids aggregating the facts.
    """
    years = [
        year for (year,) in dates.selectExpr("year(full_date)").distinct().collect()
    ]
    overlaps_year = "year(span_start) <= y AND (year(span_end) < y) IS NOT TRUE"
    intervals_by_year = (
        _build_disjoint_intervals(tickers)
        .withColumn("years", lit(years).cast("array<int>"))
        .withColumns(
            to_column_map(_year=f"explode(filter(years, y -> {overlaps_year}))")
        )
        .groupBy("ticker_symbol", "_year")
        .agg(
            *to_agg_columns(spans="collect_list(struct(span_start, span_end, version))")
        )
    )
    matching_intervals_expr = "filter(spans, span -> span.span_start <= full_date AND (span.span_end <= full_date) IS NOT TRUE)"
    facts_with_year = facts.withColumns(to_column_map(_year="year(full_date)"))
    joined = lookup_join(
        facts_with_year, checkpoint(intervals_by_year), ["ticker_symbol", "_year"]
    )
    return joined.selectExpr(
        *facts.columns, f"get({matching_intervals_expr}, 0).version AS version"
    )


def _build_versions(
    snapshots: DataFrame, state_before: str, versions_before: str
) -> DataFrame:
    """Create a version for each daily snapshot whose tracked attributes differ from the previous state."""
    return (
        snapshots.withColumns(
            to_column_map(
                previous=f"coalesce(lag({_TRACKED_STRUCT}) OVER ({_VERSION_WINDOW}), {state_before})"
            )
        )
        .filter(f"{_TRACKED_STRUCT} IS DISTINCT FROM previous")
        .withColumns(
            to_column_map(
                version_no=f"{versions_before} + row_number() OVER ({_VERSION_WINDOW})",
                end_date=f"lead(effective_date) OVER ({_VERSION_WINDOW})",
            )
        )
        .withColumns(to_column_map(is_current="end_date IS NULL"))
        .selectExpr("ticker_symbol", "version_no", *TRACKED_COLUMNS, *VALIDITY_COLUMNS)
    )


def _build_disjoint_intervals(tickers: DataFrame) -> DataFrame:
    """Split each symbol's timeline at every version boundary and select the latest version covering each interval.

    Versions with the same start and end are deduplicated first, since only one can be selected. This bounds both
    the intervals and the versions per symbol by the calendar range.
    """
    intervals = (
        tickers.selectExpr(
            "ticker_symbol", "explode(array(effective_date, end_date)) AS span_start"
        )
        .filter("span_start IS NOT NULL")
        .distinct()
        .withColumns(
            to_column_map(
                span_end="lead(span_start) OVER (PARTITION BY ticker_symbol ORDER BY span_start)"
            )
        )
    )
    dedup_keys = ["ticker_symbol", "effective_date", "end_date"]
    versions = first_per_key(tickers, dedup_keys, "ticker_key").selectExpr(
        *dedup_keys,
        "struct(ticker_key, version_no, sector, industry, market_cap) AS version",
    )
    matches = fan_out_join(
        *checkpoint_all(intervals, versions), ["ticker_symbol"]
    ).filter("effective_date <= span_start AND (end_date <= span_start) IS NOT TRUE")
    return first_per_key(
        matches,
        ["ticker_symbol", "span_start"],
        "effective_date DESC, version.ticker_key",
    )
