"""Convert logged requests, each a comma-separated ticker list and a period, into work items."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    expr,
    from_json,
    lit,
    unix_micros,
)

from barloom.functions import to_agg_columns, to_select_exprs
from barloom.functions.dates import utc_day
from barloom.functions.text import deterministic_uuid, split_comma_list
from barloom.operators.periods import period_or_default

# Requests are served in this order.
REQUEST_ORDER = "requested_at, request_id"


def create_request(
    spark: SparkSession, tickers: str, period: str, batch_id: str | None = None
) -> DataFrame:
    """Create a request log row for the current time, using the timestamp in epoch microseconds as its id."""
    now = lit(datetime.now(timezone.utc))
    return spark.range(1, numPartitions=1).select(
        unix_micros(now).alias("request_id"),
        now.alias("requested_at"),
        lit(tickers).alias("tickers"),
        lit(period).alias("period_code"),
        lit(batch_id).cast("string").alias("batch_id"),
    )


def build_work_items(requests: DataFrame) -> DataFrame:
    """Return one row per request and distinct ticker (case-sensitive), with the matching vendor ``symbol``.

    A missing batch id is generated deterministically from the run and the request id, so all rows of a
    request share the same id even if they are recomputed.
    """
    generated_batch_id = deterministic_uuid(f"concat('{uuid.uuid4()}', request_id)")
    tickers = f"array_remove(array_distinct({split_comma_list('tickers')}), '')"
    return (
        _normalize_requests(requests)
        .selectExpr("*", f"posexplode({tickers}) AS (place, ticker)")
        .selectExpr(
            "request_id",
            "ticker",
            "place + 1 AS list_position",
            "requested_at",
            "period_code",
            *to_select_exprs(
                batch_generated="coalesce(batch_id, '') = ''",
                batch_id=f"coalesce(nullif(batch_id, ''), {generated_batch_id})",
                symbol="upper(ticker)",
            ),
            "as_of",
        )
    )


def explode_requested_symbols(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per distinct upper-cased ticker, as ``symbol``."""
    return parse_symbol_lists(requests).selectExpr(
        "* EXCEPT (symbols)", "explode(symbols) AS symbol"
    )


def build_scheduled_requests(
    symbols: DataFrame, scheduled_runs: DataFrame, period: str
) -> DataFrame:
    """Build ``explode_requested_symbols`` rows for all ``symbols`` at the scheduled runs (run_id, started_at).

    Same-day runs would select the same quotes, so only the first is kept. This limits the collect to one row per day.
    """
    runs_by_day = scheduled_runs.groupBy(expr(utc_day("started_at")).alias("as_of"))
    first_runs = runs_by_day.agg(
        *to_agg_columns(tick="min(array(unix_micros(started_at), run_id))")
    ).collect()
    runs_array = from_json(
        lit(json.dumps([row.tick for row in first_runs])), "array<array<bigint>>"
    )
    requests = symbols.select(
        "symbol", explode(runs_array).alias("tick"), lit(period).alias("period_code")
    )
    requested_at = "timestamp_micros(tick[0])"
    return requests.selectExpr(
        "symbol",
        "period_code",
        *to_select_exprs(
            request_id="tick[1]", requested_at=requested_at, as_of=utc_day(requested_at)
        ),
    )


def parse_symbol_lists(requests: DataFrame) -> DataFrame:
    """Return one row per request with its distinct upper-cased tickers in the ``symbols`` array."""
    symbols = f"array_remove(array_distinct({split_comma_list('upper(tickers)')}), '')"
    return _normalize_requests(requests).selectExpr(
        "request_id", "requested_at", "as_of", "period_code", f"{symbols} AS symbols"
    )


def explode_request_items(requests: DataFrame) -> DataFrame:
    """Explode each ticker list, keeping blanks and duplicates. ``is_first`` flags a symbol's first occurrence."""
    return (
        _normalize_requests(requests)
        .selectExpr("*", f"{split_comma_list('upper(tickers)')} AS items")
        .selectExpr("*", "posexplode(items) AS (place, symbol)")
        .selectExpr(
            "request_id",
            "as_of",
            "period_code",
            "symbol",
            "place + 1 AS item_no",
            "array_position(items, symbol) = place + 1 AS is_first",
        )
    )


def summarize_request_outcomes(
    requests: DataFrame,
    work_items: DataFrame,
    missing_items: DataFrame,
    enriched: DataFrame,
) -> DataFrame:
    """Count ``work_items`` and ``enriched`` records per request, with an error code if there are no records.

    ``missing_items`` holds the work items for which the vendor had no data.
    """
    outcomes = requests.select("request_id").distinct()
    count_sources = {
        "tickers_requested": work_items,
        "tickers_without_data": missing_items,
        "records_transformed": enriched,
    }
    for name, df in count_sources.items():
        outcomes = outcomes.join(
            df.groupBy("request_id").agg(count("*").alias(name)), "request_id", "left"
        )
    return outcomes.fillna(0, list(count_sources)).selectExpr(
        "*",
        "CASE WHEN tickers_requested = 0 THEN 'tickers_required' "
        "WHEN tickers_without_data = tickers_requested THEN 'no_data' "
        "WHEN records_transformed = 0 THEN 'no_valid_records' END AS error_code",
    )


def get_most_requested(requests: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` ticker and period combinations by request count.

    Counts are exact: partial aggregation runs before the shuffle, so an approximate sketch would save very little.
    """
    return (
        explode_requested_symbols(requests)
        .groupBy("symbol", "period_code")
        .agg(*to_agg_columns(requests="count(*)"))
        .orderBy(desc("requests"), "symbol", "period_code")
        .limit(limit)
        .selectExpr(
            "row_number() OVER (ORDER BY requests DESC, symbol, period_code) AS place",
            "symbol AS ticker",
            "period_code",
            "requests",
        )
    )


def _normalize_requests(requests: DataFrame) -> DataFrame:
    return requests.distinct().selectExpr(
        "request_id",
        "requested_at",
        "tickers",
        "batch_id",
        *to_select_exprs(
            period_code=period_or_default("period_code"), as_of=utc_day("requested_at")
        ),
    )
