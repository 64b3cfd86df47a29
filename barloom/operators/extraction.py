"""Extract vendor quotes and company profiles as of the time of each request."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, format_string, lit

from barloom.functions import to_agg_columns, to_column_map
from barloom.operators.periods import (
    distinct_quotes,
    explode_latest_periods,
    with_period_bounds,
)
from barloom.scaling.concurrency import run_concurrently
from barloom.scaling.joins import fan_out_join, fits_broadcast, lookup_join
from barloom.scaling.numbering import first_per_key
from barloom.scaling.scratch import checkpoint
from barloom.scaling.series import MAX, POSITION, apply_per_series
from barloom.sources.schemas import COMPANY_FIELDS, PRICES

# Error message for a ticker with no vendor history.
NO_DATA_MESSAGE = "No data found for ticker '%s'. It may be invalid or delisted."

PERIOD_LOOKUP_KEYS = ["symbol", "as_of", "period_code"]
LATEST_SNAPSHOT_ORDER = "fetched_at DESC, snapshot_id DESC"

_MAX_FILTER_SYMBOLS = 100

_QUOTE_EXPORT_EXPRS = [
    "string(trade_date) AS bar_date",
    *PRICES,
    "volume",
    "coalesce(dividends, 0D) AS dividend",
]


def get_latest_history(history: DataFrame, period: str) -> DataFrame:
    """Return each symbol's unvalidated quotes for its latest period. Deduplication runs after the period filter."""
    quotes = distinct_quotes(explode_latest_periods(history, history, [period]))
    return quotes.selectExpr("quote_id", "symbol", *_QUOTE_EXPORT_EXPRS)


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return the latest snapshot for each symbol. Nulls are not filled from older snapshots."""
    return first_per_key(profiles, ["symbol"], LATEST_SNAPSHOT_ORDER)


def with_date_ranges(items: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``first_date`` and ``last_date`` to each work item, resolving each distinct lookup key once."""
    return lookup_join(
        items,
        checkpoint(
            with_period_bounds(items.select(*PERIOD_LOOKUP_KEYS).distinct(), history)
        ),
        PERIOD_LOOKUP_KEYS,
    )


def join_quotes_in_range(
    date_ranges: DataFrame,
    history: DataFrame,
    preprocess: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join each range to its symbol's quotes from ``first_date`` to ``last_date``, applying ``preprocess`` to the quotes.

    The range join is rewritten as an equi-join on symbol and month. Quotes in months that no range covers are
    filtered out first, so they are never preprocessed, shuffled or checkpointed.
    """

    def month_index(date_column: str) -> str:
        return f"(year({date_column}) * 12 + month({date_column}))"

    date_ranges = checkpoint(date_ranges)
    range_months = date_ranges.withColumns(
        to_column_map(
            _month=f"explode(sequence({month_index('first_date')}, {month_index('last_date')}))"
        )
    )
    join_keys = range_months.select("symbol", "_month").distinct()
    (min_day, max_day), can_broadcast = run_concurrently(
        date_ranges.sparkSession,
        date_ranges.selectExpr(
            "unix_date(min(first_date))", "unix_date(max(last_date))"
        ).first,
        lambda: fits_broadcast(join_keys),
    )
    in_range = col("trade_date").between(
        *(date_from_unix_date(lit(day).cast("int")) for day in (min_day, max_day))
    )
    history_in_range = history.filter(in_range).withColumns(
        to_column_map(_month=month_index("trade_date"))
    )
    matched_quotes = lookup_join(
        history_in_range, join_keys, ["symbol", "_month"], "left_semi", can_broadcast
    ).select(history.columns)
    quotes = checkpoint(
        preprocess(matched_quotes).withColumns(
            to_column_map(_month=month_index("trade_date"))
        )
    )
    joined = fan_out_join(range_months, quotes, ["symbol", "_month"])
    return joined.filter("trade_date BETWEEN first_date AND last_date").drop("_month")


def with_company_fields(items: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add company fields from the symbol's latest snapshot at or before ``requested_at`` (an as-of join).

    Requests and snapshots are unioned into one timeline per symbol, and the latest snapshot is forward-filled.
    This is linear in both inputs, whereas a range join would pair every request with every earlier snapshot.
    """
    request_events = items.selectExpr(
        "symbol",
        "requested_at AS _at",
        "true AS _is_request",
        "request_id AS _id",
        "ticker AS _tie",
        "struct(*) AS item",
    )
    snapshot_events = profiles.selectExpr(
        "symbol",
        "fetched_at AS _at",
        "false AS _is_request",
        "snapshot_id AS _id",
        f"struct({', '.join(COMPANY_FIELDS)}) AS company",
    ).distinct()
    snapshot_expr = f"IF(_is_request, NULL, struct({POSITION}, company))"
    return apply_per_series(
        request_events.unionByName(snapshot_events, allowMissingColumns=True),
        ["symbol"],
        ["_at", "_is_request", "_id", "_tie"],
        lambda timeline: timeline.running("latest", MAX, snapshot_expr)
        .rows.filter("_is_request")
        .selectExpr("item.*", "latest.company.*"),
    )


def extract_records(
    items: DataFrame, history: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each work item's unvalidated quotes, enriched with its batch ID and company fields."""
    date_ranges = with_date_ranges(with_company_fields(items, profiles), history)
    return join_quotes_in_range(date_ranges, history, distinct_quotes).selectExpr(
        "batch_id",
        "request_id",
        "list_position",
        "ticker",
        "quote_id",
        *_QUOTE_EXPORT_EXPRS,
        *COMPANY_FIELDS,
    )


def find_missing_tickers(items: DataFrame, history: DataFrame) -> DataFrame:
    """Return an error row for each work item whose symbol has no quote on or before the request date."""
    listing_dates = history.groupBy("symbol").agg(
        *to_agg_columns(listed_on="min(trade_date)")
    )
    return (
        lookup_join(items, checkpoint(listing_dates), ["symbol"])
        .filter("(listed_on <= as_of) IS NOT TRUE")
        .select(
            "batch_id",
            "request_id",
            "ticker",
            format_string(NO_DATA_MESSAGE, "ticker").alias("error_text"),
        )
    )


def filter_by_symbols(vendor_table: DataFrame, items: DataFrame) -> DataFrame:
    """Filter a vendor table to the symbols in ``items``.

    A short symbol list uses an ``IN`` predicate, which enables file skipping. A longer one uses a semi join.
    """
    symbols = checkpoint(items.select("symbol").distinct())
    symbol_list = [symbol for (symbol,) in symbols.take(_MAX_FILTER_SYMBOLS + 1)]
    if len(symbol_list) <= _MAX_FILTER_SYMBOLS:
        return vendor_table.filter(col("symbol").isin(symbol_list))
    return lookup_join(vendor_table, symbols, ["symbol"], "left_semi")
