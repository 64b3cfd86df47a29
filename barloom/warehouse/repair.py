"""Repair of overlaps, gaps and duplicates in ticker dimension versions, and of the facts that reference them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions import to_agg_columns, to_column_map
from barloom.scaling.joins import lookup_join
from barloom.scaling.scratch import checkpoint
from barloom.warehouse.star import join_dates

_VERSION_KEY = ["ticker_symbol", "effective_date"]
_VERSION_WINDOW = "OVER (PARTITION BY ticker_symbol ORDER BY effective_date)"


def repair_versions(tickers: DataFrame) -> DataFrame:
    """Deduplicate versions by symbol and effective date, keeping the row with the lowest key.

    Versions are renumbered, and each ends where the next starts. ``rows_merged`` counts the duplicates merged into
    a version, and ``is_changed`` flags whether its own row was modified.
    """
    surviving_keys = tickers.groupBy(*_VERSION_KEY).agg(
        *to_agg_columns(ticker_key="min(ticker_key)", rows_merged="count(*) - 1")
    )
    validity_expr = "struct(version_no, end_date, is_current)"
    return (
        tickers.join(surviving_keys.drop(*_VERSION_KEY), "ticker_key")
        .withColumns(to_column_map(before=validity_expr))
        .withColumns(
            to_column_map(
                version_no=f"row_number() {_VERSION_WINDOW}",
                end_date=f"lead(effective_date) {_VERSION_WINDOW}",
            )
        )
        .withColumns(to_column_map(is_current="end_date IS NULL"))
        .withColumns(
            to_column_map(is_changed=f"before IS DISTINCT FROM {validity_expr}")
        )
        .drop("before")
    )


def with_corrected_ticker_key(
    facts: DataFrame, tickers: DataFrame, versions: DataFrame, dates: DataFrame
) -> DataFrame:
    """Add ``right_key``: the key of the repaired version effective on the fact's date, or else the symbol's first.

    A fact with an unknown date uses its dimension row's effective date, and a fact with no dimension row keeps its
    key. Each symbol's versions are collected into one array (at most one entry per day) to avoid join fan-out.
    """
    timelines = versions.groupBy("ticker_symbol").agg(
        *to_agg_columns(
            timeline="sort_array(collect_list(struct(effective_date, ticker_key)))"
        )
    )
    enriched_facts = lookup_join(
        join_dates(facts, dates, "left"),
        tickers.select("ticker_key", *_VERSION_KEY),
        ["ticker_key"],
    )
    started_count_expr = "array_size(filter(timeline, version -> version.effective_date <= coalesce(full_date, effective_date)))"
    return lookup_join(
        enriched_facts, checkpoint(timelines), ["ticker_symbol"]
    ).selectExpr(
        *facts.columns,
        f"coalesce(timeline[greatest({started_count_expr} - 1, 0)].ticker_key, ticker_key) AS right_key",
    )


def with_fact_counts(versions: DataFrame, corrected_facts: DataFrame) -> DataFrame:
    """Add each version's fact count (``facts``) and the number reassigned from another key (``facts_moved``)."""
    counts = corrected_facts.groupBy("right_key").agg(
        *to_agg_columns(
            facts="count(*)", facts_moved="count_if(ticker_key <> right_key)"
        )
    )
    versions_with_counts = versions.join(
        counts.withColumnRenamed("right_key", "ticker_key"), "ticker_key", "left"
    )
    return versions_with_counts.fillna(0, ["facts", "facts_moved"])
