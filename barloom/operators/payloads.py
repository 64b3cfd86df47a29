"""Parse bars from the JSON payloads of client posts and extract responses.

Bodies are parsed as ``VARIANT``, which preserves each value's JSON type, so ``"12"`` and ``12`` can be
distinguished without leaving the JVM. A malformed body or value never fails a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions import to_agg_columns, to_select_exprs
from barloom.functions.json_limits import MAX_NUMBER, enforce_json_limits
from barloom.functions.json_values import json_number, json_text, coerce_json_number
from barloom.functions.numbers import finite
from barloom.operators.cleaning import IS_VALID, clean
from barloom.sources.schemas import PRICES

# Maps each column to its source JSON key.
RECORD_KEYS = {
    "ticker": "Ticker",
    "bar_date": "Date",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "volume": "Volume",
    "dividend": "Dividend",
    "industry": "industry",
    "sector": "sector",
    "market_cap": "marketCap",
    "average_volume": "averageVolume",
    "trailing_pe": "trailingPE",
    "forward_pe": "forwardPE",
}

BATCH_ID_OR_UNKNOWN = "coalesce(batch_id, 'unknown') AS batch_id"

_RECORD_TYPE = f"struct<{', '.join(f'{key}: variant' for key in RECORD_KEYS.values())}>"
_FIELD_PATHS = {column: f"record.{key}" for column, key in RECORD_KEYS.items()}

# Unlike in the typed feed, a dividend that is present but unparseable invalidates its record.
_HAS_DIVIDEND = "dividend IS NOT NULL"


def parse_posts(posts: DataFrame) -> DataFrame:
    """Parse each post into an ``elements`` array, or a ``problem`` code if its body is invalid."""
    return _with_document(posts, "raw_data: variant").selectExpr(
        "post_id",
        "try_cast(document.raw_data AS array<variant>) AS elements",
        "CASE WHEN document IS NULL THEN 'unreadable' WHEN document.raw_data IS NULL THEN 'raw_data_required' "
        "WHEN elements IS NULL THEN 'raw_data_not_list' END AS problem",
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into ``status``, ``batch_id`` and data ``entries``, or ``unusable_body`` if invalid.

    A variant sorts object members by key, so the body is parsed a second time to preserve document order.
    """
    members_expr = (
        "IF(document IS NULL, NULL, from_json(json, 'data map<string, variant>').data)"
    )
    entry_expr = (
        "struct(member.key AS name, try_cast(member.value AS array<variant>) AS elements, "
        "try_variant_get(member.value, '$.error', 'string') AS error_text)"
    )
    # Keep the first value of a duplicate key. Map lookups are slow, so only use them for bodies with duplicates.
    distinct_keys = "array_distinct(map_keys(members))"
    first_entries = f"transform({distinct_keys}, name -> struct(name AS key, members[name] AS value))"
    deduplicated = f"IF(array_size({distinct_keys}) < size(members), {first_entries}, map_entries(members))"
    parsed = _with_document(responses, "batch_id: variant").selectExpr(
        "*", f"{members_expr} AS members"
    )
    with_entries = parsed.selectExpr(
        "response_id",
        "body",
        "document",
        _optimization_barrier(
            f"transform({deduplicated}, member -> {entry_expr})", "entries"
        ),
    )
    return with_entries.selectExpr(
        "response_id",
        f"{json_text('document.batch_id')} AS batch_id",
        "entries",
        "IF(entries IS NULL, body, NULL) AS unusable_body",
        "CASE WHEN document IS NULL THEN 'unreadable' WHEN entries IS NULL THEN 'no_data_key' "
        "WHEN exists(entries, entry -> array_size(entry.elements) > 0) THEN 'ok' ELSE 'no_records' END AS status",
    )


def explode_post_elements(parsed: DataFrame) -> DataFrame:
    """Explode posts into one row per element. A post with no elements yields one row with a null ``record_no``."""
    return parsed.selectExpr(
        "post_id", "problem", "posexplode_outer(elements) AS (place, element)"
    ).selectExpr("post_id", "problem", "place + 1 AS record_no", "element")


def explode_response_elements(parsed: DataFrame) -> DataFrame:
    """Explode each response into one row per element, numbered across its arrays in document order."""
    array_entries = "filter(entries, entry -> entry.elements IS NOT NULL)"
    named_elements = f"transform({array_entries}, entry -> transform(entry.elements, element -> struct(entry.name, element)))"
    items = parsed.selectExpr(
        "response_id",
        BATCH_ID_OR_UNKNOWN,
        f"posexplode(flatten({named_elements})) AS (place, item)",
    )
    return items.selectExpr(
        "response_id",
        "place + 1 AS record_no",
        "batch_id",
        "item.name AS entry_name",
        "item.element",
    )


def parse_records_strict(elements: DataFrame) -> DataFrame:
    """Parse each element's fields without type coercion. Values of an unexpected JSON type become null."""
    return _read_fields(
        elements,
        ticker=json_text(_FIELD_PATHS["ticker"]),
        bar_date=json_text(_FIELD_PATHS["bar_date"]),
        **{price: finite(json_number(_FIELD_PATHS[price])) for price in PRICES},
        volume=json_number(_FIELD_PATHS["volume"], "bigint"),
        dividend=finite(json_number(_FIELD_PATHS["dividend"])),
        sector=json_text(_FIELD_PATHS["sector"]),
        market_cap=json_number(_FIELD_PATHS["market_cap"], "bigint"),
    )


def parse_records_lenient(elements: DataFrame) -> DataFrame:
    """Parse each element as a raw bar, coercing string prices and volumes and defaulting some missing keys."""
    return _read_fields(
        elements,
        ticker=json_text(_FIELD_PATHS["ticker"]),
        bar_date=json_text(_FIELD_PATHS["bar_date"]),
        **{price: coerce_json_number(_FIELD_PATHS[price]) for price in PRICES},
        volume=coerce_json_number(_FIELD_PATHS["volume"], "bigint"),
        dividend=f"IF({_FIELD_PATHS['dividend']} IS NULL, 0D, {coerce_json_number(_FIELD_PATHS['dividend'])})",
        **{
            name: f"IF({_FIELD_PATHS[name]} IS NULL, '', {json_text(_FIELD_PATHS[name])})"
            for name in ("industry", "sector")
        },
        **{
            name: json_number(_FIELD_PATHS[name], "bigint")
            for name in ("market_cap", "average_volume")
        },
        **{
            name: json_number(_FIELD_PATHS[name])
            for name in ("trailing_pe", "forward_pe")
        },
    )


def clean_records(records: DataFrame, keep_cols: tuple[str, ...]) -> DataFrame:
    """Filter the output of ``parse_records_lenient`` to valid records and normalize them."""
    return clean(records.filter(_HAS_DIVIDEND), keep_cols)


def summarize_posts(records: DataFrame) -> DataFrame:
    """Return each post's status and its valid and dropped record counts, given ``parse_records_lenient`` output."""
    valid_count = f"count_if({_HAS_DIVIDEND} AND {IS_VALID})"
    return (
        records.groupBy("post_id", "problem")
        .agg(*to_agg_columns(listed="count(record_no)", kept=valid_count))
        .selectExpr(
            "post_id",
            "coalesce(problem, IF(kept = 0, 'no_valid_records', 'success')) AS status",
            "IF(problem IS NULL, kept, NULL) AS records_processed",
            "IF(problem IS NULL, listed - kept, NULL) AS records_cleaned",
        )
    )


def summarize_responses(parsed: DataFrame) -> DataFrame:
    """Return each response's status and its counts of delivered tickers, failed tickers and records."""

    def sum_over_entries(entry_expr: str) -> str:
        return f"coalesce(aggregate(entries, 0L, (total, entry) -> total + {entry_expr}), 0L)"

    return parsed.selectExpr(
        "response_id",
        "status",
        *to_select_exprs(
            tickers_delivered=sum_over_entries("int(entry.elements IS NOT NULL)"),
            tickers_failed=sum_over_entries("int(entry.elements IS NULL)"),
            records=sum_over_entries("coalesce(array_size(entry.elements), 0)"),
        ),
    )


def extract_response_errors(parsed: DataFrame) -> DataFrame:
    """Return one row per invalid body, with its full text, and one per ticker error reported in a response."""
    body_errors = parsed.filter("entries IS NULL").selectExpr(
        "response_id", "status AS problem", "unusable_body AS detail"
    )
    ticker_errors = (
        parsed.selectExpr("response_id", "inline(entries)")
        .filter("elements IS NULL")
        .selectExpr(
            "response_id",
            "'ticker_error' AS problem",
            "name AS entry_name",
            "error_text AS detail",
        )
    )
    return body_errors.unionByName(ticker_errors, allowMissingColumns=True)


def summarize_transformations(parsed: DataFrame, enriched: DataFrame) -> DataFrame:
    """Extend ``summarize_responses`` with the transformed record count and an error code if that count is zero."""
    transformed_counts = enriched.groupBy("response_id").agg(
        *to_agg_columns(transformed="count(*)")
    )
    return (
        summarize_responses(parsed)
        .join(transformed_counts, "response_id", "left")
        .selectExpr(
            "* EXCEPT (transformed)",
            "coalesce(transformed, 0L) AS records_transformed",
            "CASE WHEN records = 0 THEN 'no_data' WHEN transformed IS NULL THEN 'no_valid_records' END AS error_code",
        )
    )


def _with_document(payloads: DataFrame, fields_ddl: str) -> DataFrame:
    """Add ``document``, a struct of the given body fields; null unless the whole body is a single JSON object.

    Bodies that fail to parse are retried with their oversized values reduced. Only those bodies pass through
    Python. ``json`` holds the text used in the final parse attempt.
    """
    first_attempt = _with_parsed_json(payloads, "body", fields_ddl, "at_once")
    retry_body = F.expr(
        f"IF(at_once IS NULL AND octet_length(body) > {MAX_NUMBER}, body, NULL)"
    )
    retried = _with_parsed_json(
        first_attempt.withColumn("cut_down", enforce_json_limits(retry_body)),
        "cut_down",
        fields_ddl,
        "retried",
    )
    return retried.selectExpr(
        *payloads.columns,
        "coalesce(cut_down, body) AS json",
        "coalesce(at_once, retried) AS document",
    )


def _with_parsed_json(
    df: DataFrame, json_col: str, fields_ddl: str, output_col: str
) -> DataFrame:
    """Parse the given fields of the JSON object in ``json_col`` into the struct column ``output_col``.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text is wrapped in
    an array with its own hash as a sentinel: only well-formed JSON leaves the sentinel as the second element.
    """
    pair_expr = f"try_parse_json(concat('[', {json_col}, ',', seal, ']'))"
    with_sentinel = df.selectExpr(
        "*", f"xxhash64({json_col}) AS seal", f"{pair_expr} AS pair"
    )
    is_well_formed = "try_variant_get(pair, '$[1]', 'bigint') = seal"
    document_expr = f"IF({is_well_formed}, try_variant_get(pair, '$[0]', 'struct<{fields_ddl}>'), NULL)"
    return with_sentinel.selectExpr(
        *df.columns, _optimization_barrier(document_expr, output_col)
    )


def _read_fields(elements: DataFrame, **field_exprs: str) -> DataFrame:
    passthrough_cols = [name for name in elements.columns if name != "element"]
    return (
        elements.selectExpr(
            *passthrough_cols, f"try_cast(element AS {_RECORD_TYPE}) AS record"
        )
        .selectExpr(
            *passthrough_cols,
            _optimization_barrier(
                f"struct({', '.join(to_select_exprs(**field_exprs))})", "fields"
            ),
        )
        .selectExpr(*passthrough_cols, "fields.*")
    )


def _optimization_barrier(expr: str, alias: str) -> str:
    """Wrap ``expr`` in a generator so Catalyst does not inline it into every downstream filter on the result."""
    return f"explode(array({expr})) AS {alias}"
