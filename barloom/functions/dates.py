"""Date and time SQL expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

SECONDS_PER_DAY = 86400

_BAR_DATE_FORMAT = r"^(?!0000)\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\dZ?)?\z"

# Start times of the regular and after-hours trading sessions, in minutes since midnight.
_REGULAR_START_MINUTE = 9 * 60 + 30
_AFTER_HOURS_START_MINUTE = 17 * 60


def is_bar_date(date_str: str) -> str:
    """Check for a valid ``yyyy-MM-dd`` date, alone or followed by a valid ``THH:mm:ss`` and optional ``Z``."""
    return f"({date_str} RLIKE r'{_BAR_DATE_FORMAT}' AND {_epoch_seconds(date_str)} IS NOT NULL)"


def parse_bar_date(date_str: str) -> str:
    """Parse a valid bar date string into a timestamp."""
    return f"timestamp_seconds({_epoch_seconds(date_str)})"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY}) AS INT))"


def utc_month(timestamp: str) -> str:
    """Return the first day of a timestamp's month."""
    return f"trunc({utc_day(timestamp)}, 'month')"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def start_of_day(date: str) -> str:
    """Convert a date to a timestamp at midnight UTC."""
    return f"timestamp_seconds(unix_date({date}) * {SECONDS_PER_DAY}L)"


def second_of_day(timestamp: str) -> str:
    """Return the number of whole seconds since midnight."""
    return f"pmod(unix_seconds({timestamp}), {SECONDS_PER_DAY})"


def date_key(date: str) -> str:
    """Convert a date to an integer ``yyyyMMdd`` key."""
    return f"(year({date}) * 10000L + month({date}) * 100 + day({date}))"


def trading_session(minute_of_day: str) -> str:
    """Map a minute of the day to its trading session."""
    return (
        f"CASE WHEN {minute_of_day} < {_REGULAR_START_MINUTE} THEN 'pre_market' "
        f"WHEN {minute_of_day} >= {_AFTER_HOURS_START_MINUTE} THEN 'after_hours' ELSE 'regular' END"
    )


def _epoch_seconds(date_str: str) -> str:
    """Parse to epoch seconds. Date-only strings, the common case, parse several times faster as ``DATE``."""
    date_seconds = f"unix_date(try_cast({date_str} AS DATE)) * {SECONDS_PER_DAY}L"
    timestamp_seconds = f"CAST(try_cast({date_str} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS BIGINT)"
    return f"IF(octet_length({date_str}) = 10, {date_seconds}, {timestamp_seconds})"
