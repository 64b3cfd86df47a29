"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping

PRICES = ["open_price", "high_price", "low_price", "close_price"]
STORED_PRICE_TYPE = "decimal(12,4)"

# Company attributes from the vendor, attached to every extracted bar.
COMPANY_FIELDS = {
    "industry": "string",
    "sector": "string",
    "full_time_employees": "bigint",
    "market_cap": "bigint",
    "previous_close": "double",
    "average_volume": "bigint",
    "currency": "string",
    "dividend_rate": "double",
    "dividend_yield": "double",
    "trailing_pe": "double",
    "forward_pe": "double",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


_QUOTE_SCHEMA = f"{to_ddl(dict.fromkeys(PRICES, 'double'))}, volume bigint"

SCHEMAS = {
    "raw_bars": (
        "record_id bigint, batch_id string, received_at timestamp, ticker string, bar_date string, "
        f"{_QUOTE_SCHEMA}, dividend double, {to_ddl(COMPANY_FIELDS)}"
    ),
    "vendor_history": f"quote_id bigint, symbol string, trade_date date, {_QUOTE_SCHEMA}, dividends double",
    "vendor_profiles": (
        "snapshot_id bigint, symbol string, fetched_at timestamp, company_name string, "
        f"{to_ddl(COMPANY_FIELDS)}, business_summary string"
    ),
    "load_requests": (
        "request_id bigint, requested_at timestamp, tickers string, period_code string, batch_id string"
    ),
    "extract_responses": "response_id bigint, received_at timestamp, body string",
    "transform_posts": "post_id bigint, received_at timestamp, body string",
    "fact_stock_prices": (
        "fact_id bigint, ticker_key bigint, date_key bigint, time_key bigint, "
        f"{to_ddl(dict.fromkeys(PRICES, STORED_PRICE_TYPE))}, volume bigint, created_at timestamp"
    ),
    "dim_ticker": (
        "ticker_key bigint, ticker_symbol string, company_name string, sector string, industry string, "
        "market_cap bigint, effective_date date, end_date date, is_current boolean, version_no int, "
        "created_at timestamp"
    ),
    "dim_date": "date_key bigint, full_date date",
    "dim_time": "time_key bigint, hour_of_day int, minute_of_hour int, period_code string",
    "scheduler_calls": (
        "call_id bigint, run_id bigint, step_name string, started_at timestamp, duration_ms bigint, "
        "http_status int, error_text string"
    ),
    "traded_bars": f"bar_id bigint, symbol string, bar_time timestamp, {_QUOTE_SCHEMA}, dividend double",
    "corporate_actions": "action_id bigint, symbol string, announced_at timestamp, ex_date date, split_ratio double",
}
