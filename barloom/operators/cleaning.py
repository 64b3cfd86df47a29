"""Validate and normalize bars. Invalid records are dropped or quarantined and never fail a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions import to_agg_columns, to_select_exprs, to_column_map
from barloom.functions.dates import is_bar_date, start_of_day, parse_bar_date
from barloom.functions.numbers import finite, is_finite, round_half_up
from barloom.functions.text import is_ticker, normalize_ticker
from barloom.sources.schemas import PRICES

# Maps each reject reason to the predicate a valid record must satisfy. The first failing rule is reported.
VALIDATION_RULES = {
    "missing_field": " AND ".join(
        f"{name} IS NOT NULL" for name in [*PRICES, "volume"]
    ),
    "bad_ticker": is_ticker("ticker"),
    "not_finite": " AND ".join(is_finite(price) for price in PRICES),
    "bad_price": " AND ".join(f"{price} > 0" for price in PRICES),
    "bad_volume": "volume >= 0",
    "bad_range": "low_price <= least(open_price, close_price) AND greatest(open_price, close_price) <= high_price",
    "bad_date": is_bar_date("bar_date"),
}

IS_VALID = " AND ".join(f"({rule})" for rule in VALIDATION_RULES.values())

# Checks only the price and volume rules.
HAS_VALID_PRICES = " AND ".join(
    f"({rule})"
    for name, rule in VALIDATION_RULES.items()
    if name not in ("bad_ticker", "bad_date")
)

_REJECT_REASON = (
    "CASE "
    + " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'"
        for reason, rule in VALIDATION_RULES.items()
    )
    + " END"
)

_ROUNDED_PRICES = {
    price: f"coalesce({round_half_up(price)}, {price})" for price in PRICES
}

_NORMALIZATION_EXPRS = {
    "ticker": normalize_ticker("ticker"),
    "bar_time": parse_bar_date("bar_date"),
    **_ROUNDED_PRICES,
    "volume": "volume",
    "dividend": finite("dividend", otherwise="0D"),
    "industry": "industry",
    "sector": "sector",
    "market_cap": "market_cap",
    "trailing_pe": finite("trailing_pe"),
    "forward_pe": finite("forward_pe"),
    "dividend_yield": finite("dividend_yield"),
    "dividend_rate": finite("dividend_rate"),
    "average_volume": "average_volume",
    "previous_close": finite("previous_close"),
}

BAR_COLUMNS = list(_NORMALIZATION_EXPRS)


def clean(
    records: DataFrame, passthrough_columns: tuple[str, ...] = ("record_id",)
) -> DataFrame:
    """Return normalized valid records, with ``passthrough_columns`` first. Missing company columns are not added."""
    available_columns = {*records.columns, "bar_time"}
    exprs = {
        name: expr
        for name, expr in _NORMALIZATION_EXPRS.items()
        if name in available_columns
    }
    return records.filter(IS_VALID).selectExpr(
        *passthrough_columns, *to_select_exprs(**exprs)
    )


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Return vendor quotes that pass bar validation, rounding prices and adding ``ticker`` and ``bar_time``."""
    rules = {
        **VALIDATION_RULES,
        "bad_ticker": is_ticker("symbol"),
        "bad_date": "year(trade_date) BETWEEN 1 AND 9999",
    }
    return quotes.filter(
        " AND ".join(f"({rule})" for rule in rules.values())
    ).selectExpr(
        "quote_id",
        "symbol",
        "trade_date",
        *to_select_exprs(
            ticker=normalize_ticker("symbol"),
            bar_time=start_of_day("trade_date"),
            **_ROUNDED_PRICES,
        ),
        "volume",
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw records that ``clean`` drops, with the first failing rule as ``reason``."""
    return records.filter(f"({IS_VALID}) IS NOT TRUE").withColumns(
        to_column_map(reason=_REJECT_REASON)
    )


def count_by_batch(records: DataFrame) -> DataFrame:
    """Count valid and rejected records per batch, with a breakdown by reject reason."""
    return (
        records.selectExpr("batch_id", f"{_REJECT_REASON} AS reason")
        .groupBy("batch_id")
        .agg(
            *to_agg_columns(
                status="IF(count(reason) = count(*), 'no_valid_records', 'success')",
                records_in="count(*)",
                records_processed="count(*) - count(reason)",
                records_cleaned="count(reason)",
                **{
                    reason: f"count_if(reason = '{reason}')"
                    for reason in VALIDATION_RULES
                },
            )
        )
    )


def count_by_reject_reason(records: DataFrame) -> DataFrame:
    """Return the record count, share of all records and first record ID for each reject reason.

    A record is counted only under the first rule it fails.
    """
    reason_structs = [
        f"struct('{reason}' AS reason, count_if(reason = '{reason}') AS records, "
        f"min(record_id) FILTER (WHERE reason = '{reason}') AS first_record_id)"
        for reason in VALIDATION_RULES
    ]
    return (
        records.selectExpr("record_id", f"{_REJECT_REASON} AS reason")
        .agg(
            *to_agg_columns(
                rules=f"array({', '.join(reason_structs)})", received="count(*)"
            )
        )
        .selectExpr("inline(rules)", "received")
        .selectExpr(
            "reason",
            "records",
            "try_divide(records, received) AS share",
            "first_record_id",
        )
    )
