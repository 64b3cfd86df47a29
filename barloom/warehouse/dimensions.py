"""Helpers for finding missing dimension rows and assigning their keys and attributes.

If several stored rows share a natural key, the one with the lowest surrogate key is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions import to_agg_columns, to_select_exprs, to_column_map
from barloom.functions.dates import date_key, second_of_day, trading_session, utc_day
from barloom.functions.text import normalize_ticker
from barloom.operators.extraction import get_latest_profiles
from barloom.scaling.numbering import first_per_key, number_rows

TIME_SLOT_COLUMNS = ["period_code", "hour_of_day", "minute_of_hour"]

# Daily loads are assigned to the market close time slot.
CLOSING_TIME = {"hour_of_day": "16", "minute_of_hour": "0"}

# Default attributes for a new company until a profile provides them.
TICKER_DEFAULTS = {
    "company_name": "concat(ticker_symbol, ' Corporation')",
    "sector": "'Technology'",
    "industry": "'Software'",
    "market_cap": "1000000000L",
}

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = tuple(
    "January February March April May June July August September October November December".split()
)


def get_max_key(df: DataFrame, key_column: str) -> int:
    """Return the highest key in use, or 0 for an empty table."""
    return df.selectExpr(f"coalesce(max({key_column}), 0)").first()[0]


def get_current_tickers(tickers: DataFrame) -> DataFrame:
    """Return the current row for each symbol."""
    return first_per_key(tickers.filter("is_current"), ["ticker_symbol"], "ticker_key")


def get_watched_symbols(tickers: DataFrame) -> DataFrame:
    """Return the distinct normalized symbols that have a current row, in a ``symbol`` column."""
    return (
        tickers.filter("is_current")
        .selectExpr(f"{normalize_ticker('ticker_symbol')} AS symbol")
        .distinct()
    )


def get_date_keys(dates: DataFrame) -> DataFrame:
    """Return the key for each stored date."""
    return dates.groupBy("full_date").agg(*to_agg_columns(date_key="min(date_key)"))


def get_time_keys(times: DataFrame) -> DataFrame:
    """Return the key for each stored time slot."""
    return times.groupBy(*TIME_SLOT_COLUMNS).agg(
        *to_agg_columns(time_key="min(time_key)")
    )


def get_companies_from_profiles(profiles: DataFrame) -> DataFrame:
    """Return company attributes from each symbol's latest profile."""
    return get_latest_profiles(profiles).selectExpr(
        "symbol AS ticker_symbol", *TICKER_DEFAULTS
    )


def get_companies_from_bars(bars: DataFrame) -> DataFrame:
    """Return company attributes from each ticker's latest bar. Bars have no company name, so it is left empty."""
    latest_bars = first_per_key(bars, ["ticker"], "bar_time DESC, record_id DESC")
    return latest_bars.selectExpr(
        "ticker AS ticker_symbol",
        "'' AS company_name",
        "sector",
        "industry",
        "market_cap",
    )


def find_unregistered_symbols(
    symbols: DataFrame, existing_tickers: DataFrame
) -> DataFrame:
    """Return the distinct ``ticker_symbol`` values that have no current dimension row."""
    registered_symbols = (
        existing_tickers.filter("is_current").select("ticker_symbol").distinct()
    )
    return (
        symbols.select("ticker_symbol")
        .distinct()
        .join(registered_symbols, "ticker_symbol", "left_anti")
    )


def build_new_tickers(
    new_symbols: DataFrame, max_key: int, companies: DataFrame | None = None
) -> DataFrame:
    """Build an initial version, effective today, for each unregistered symbol, with keys starting after ``max_key``.

    Attributes that are null or empty in ``companies`` fall back to ``TICKER_DEFAULTS``.
    """
    attributes = TICKER_DEFAULTS
    if companies is not None:
        empty_to_null_exprs = {
            name: f"nullif({name}, '')"
            for name in ("company_name", "sector", "industry")
        }
        new_symbols = new_symbols.join(
            companies.withColumns(to_column_map(**empty_to_null_exprs)),
            "ticker_symbol",
            "left",
        )
        attributes = {
            name: f"coalesce({name}, {default})"
            for name, default in TICKER_DEFAULTS.items()
        }
    versions = new_symbols.selectExpr(
        "ticker_symbol",
        *to_select_exprs(
            **attributes,
            effective_date=utc_day("current_timestamp()"),
            end_date="CAST(NULL AS DATE)",
            is_current="true",
            version_no="1",
            created_at="current_timestamp()",
        ),
    )
    return number_rows(versions, "ticker_key", max_key + 1)[0]


def build_new_dates(dates: DataFrame, existing_dates: DataFrame) -> DataFrame:
    """Build a row for each ``full_date`` missing from the date dimension."""
    new_dates = (
        dates.select("full_date")
        .distinct()
        .join(existing_dates, "full_date", "left_anti")
    )
    return new_dates.withColumns(to_column_map(date_key=date_key("full_date")))


def build_new_times(
    slots: DataFrame, existing_times: DataFrame, max_key: int
) -> DataFrame:
    """Build a row for each missing time slot, with keys after ``max_key``. Times of day bound the row count."""
    new_slots = (
        slots.select(*TIME_SLOT_COLUMNS)
        .distinct()
        .join(existing_times, TIME_SLOT_COLUMNS, "left_anti")
    )
    return new_slots.withColumns(
        to_column_map(
            time_key=f"{max_key}L + row_number() OVER (ORDER BY {', '.join(TIME_SLOT_COLUMNS)})"
        )
    )


def with_closing_time(df: DataFrame) -> DataFrame:
    """Add the market close hour and minute, which together with ``period_code`` form a daily load's time slot."""
    return df.withColumns(to_column_map(**CLOSING_TIME))


def get_intraday_slots(bars: DataFrame) -> DataFrame:
    """Return the time slot of each bar with a non-midnight timestamp."""
    seconds_expr = second_of_day("bar_time")
    return bars.filter(f"{seconds_expr} > 0").selectExpr(
        *to_select_exprs(
            period_code="'1d'",
            hour_of_day=f"int({seconds_expr} DIV 3600)",
            minute_of_hour=f"int({seconds_expr} % 3600 DIV 60)",
        )
    )


def with_calendar(dates: DataFrame) -> DataFrame:
    """Add the calendar attributes of ``full_date``. There is no holiday calendar, so ``is_holiday`` is always false."""
    return dates.withColumns(
        to_column_map(
            year="year(full_date)",
            quarter="quarter(full_date)",
            month="month(full_date)",
            day="day(full_date)",
            day_of_week="weekday(full_date)",
            day_name=f"array{DAY_NAMES}[weekday(full_date)]",
            month_name=f"array{MONTH_NAMES}[month(full_date) - 1]",
            is_weekend="weekday(full_date) >= 5",
            is_holiday="false",
        )
    )


def with_session(times: DataFrame) -> DataFrame:
    """Add the trading session of each time slot."""
    return times.withColumns(
        to_column_map(
            trading_session=trading_session("hour_of_day * 60L + minute_of_hour")
        )
    )


def union_with_flag(
    existing_df: DataFrame, new_df: DataFrame, flag_column: str = "is_new"
) -> DataFrame:
    """Union existing and new rows using the columns of ``existing_df``; ``flag_column`` is true for new rows."""
    return existing_df.selectExpr("*", f"false AS {flag_column}").union(
        new_df.selectExpr(*existing_df.columns, f"true AS {flag_column}")
    )
