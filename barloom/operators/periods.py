"""Period codes and the date ranges they cover in a symbol's history.

A period ends on the symbol's latest trading date, so a delisted symbol still has data for its final month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions import to_agg_columns, to_column_map
from barloom.scaling.joins import lookup_join
from barloom.scaling.scratch import checkpoint

# Period lengths by code, in trading days or calendar months.
TRADING_DAY_PERIODS = {"1d": 1, "5d": 5}
MONTH_PERIODS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "5y": 60}
PERIOD_CODES = [*TRADING_DAY_PERIODS, *MONTH_PERIODS]
DEFAULT_PERIOD = "1mo"


def validate_period(code: str) -> None:
    """Raise a ``ValueError`` for an unknown period code."""
    if code not in PERIOD_CODES:
        raise ValueError(
            f"period must be one of {', '.join(PERIOD_CODES)}; got {code!r}"
        )


def period_or_default(code_expr: str) -> str:
    """Return a SQL expression that replaces an unknown period code with the default."""
    return f"IF({code_expr} IN {tuple(PERIOD_CODES)}, {code_expr}, '{DEFAULT_PERIOD}')"


def distinct_quotes(history: DataFrame) -> DataFrame:
    """Remove exact duplicate rows from the vendor's quotes."""
    return history.distinct()


def explode_latest_periods(
    quotes: DataFrame, history: DataFrame, codes: Sequence[str] = PERIOD_CODES
) -> DataFrame:
    """Explode each quote into one row per ``period_code`` that covers it.

    Period bounds are computed from ``history``, where dates of invalid quotes also count as trading dates.
    """

    def start_date_expr(code: str) -> str:
        if code in TRADING_DAY_PERIODS:
            return f"array_min(slice(newest_first, 1, {TRADING_DAY_PERIODS[code]}))"
        return _month_period_start(code, "newest_first[0]")

    # The collected set is bounded by the number of calendar days, regardless of a symbol's quote count.
    start_dates = (
        history.groupBy("symbol")
        .agg(*to_agg_columns(newest_first="sort_array(collect_set(trade_date), false)"))
        .selectExpr(
            "symbol", *(f"{start_date_expr(code)} AS _from_{code}" for code in codes)
        )
    )
    matching_periods = ", ".join(
        f"IF(trade_date >= _from_{code}, '{code}', NULL)" for code in codes
    )
    return (
        lookup_join(quotes, checkpoint(start_dates), ["symbol"], "inner")
        .selectExpr(
            f"explode(array({matching_periods})) AS period_code", *quotes.columns
        )
        .filter("period_code IS NOT NULL")
    )


def with_period_bounds(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Add the period's point-in-time ``first_date`` and ``last_date`` at ``as_of``; null if there is no history.

    ``requests`` has one row per ``symbol``, ``as_of`` day and ``period_code``. It is as-of joined to the symbol's
    trading dates using a union and a window. Per symbol, both inputs are bounded by the number of calendar days.
    """
    trading_dates = (
        history.select("symbol", "trade_date")
        .distinct()
        .withColumns(to_column_map(as_of="trade_date"))
    )
    # Requests have a null trade_date and sort first, so they never displace trading dates from a window frame.
    start_exprs = {
        f"_from_{code}": f"min(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date ROWS {num_days - 1} PRECEDING)"
        for code, num_days in TRADING_DAY_PERIODS.items()
    }
    as_of_window = "OVER (PARTITION BY symbol ORDER BY as_of)"
    first_date_cases = " ".join(
        f"WHEN '{code}' THEN {_month_period_start(code, 'trade_date') if code in MONTH_PERIODS else f'_from_{code}'}"
        for code in PERIOD_CODES
    )
    return (
        requests.unionByName(trading_dates, allowMissingColumns=True)
        .withColumns(to_column_map(**start_exprs))
        .withColumns(
            to_column_map(
                **{
                    name: f"max({name}) {as_of_window}"
                    for name in ["trade_date", *start_exprs]
                }
            )
        )
        .filter("period_code IS NOT NULL")
        .selectExpr(
            *requests.columns,
            f"CASE period_code {first_date_cases} END AS first_date",
            "trade_date AS last_date",
        )
    )


def compute_period_extents(history: DataFrame) -> DataFrame:
    """Compute the date range, trading day count and quote count for each symbol's seven periods."""
    daily_counts = history.groupBy("symbol", "trade_date").agg(
        *to_agg_columns(quotes="count(DISTINCT quote_id)")
    )
    extent_aggs = {
        "first_date": "min(trade_date)",
        "last_date": "max(trade_date)",
        "days": "count(*)",
    }
    by_period = explode_latest_periods(daily_counts, history).groupBy(
        "symbol", "period_code"
    )
    return by_period.agg(*to_agg_columns(**extent_aggs, quotes="sum(quotes)"))


def _month_period_start(code: str, last_date: str) -> str:
    """Return a SQL expression for the first day of a calendar-month period ending on ``last_date``."""
    return f"date_add(add_months({last_date}, -{MONTH_PERIODS[code]}), 1)"
