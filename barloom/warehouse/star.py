"""Joins from the fact table to its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barloom.scaling.joins import lookup_join


def join_tickers(
    facts: DataFrame, tickers: DataFrame, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Add ``ticker_symbol`` and ``attributes``. This dimension is unbounded, so its size is checked before broadcasting."""
    return lookup_join(
        facts,
        tickers.select("ticker_key", "ticker_symbol", *attributes),
        ["ticker_key"],
        how,
    )


def join_dates(facts: DataFrame, dates: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``full_date``. The dimension is safe to broadcast because it has one small row per day."""
    return facts.join(broadcast(dates.select("date_key", "full_date")), "date_key", how)


def join_times(facts: DataFrame, times: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``period_code``. The dimension is safe to broadcast: at most 1,440 rows (one per minute) per period code."""
    return facts.join(
        broadcast(times.select("time_key", "period_code")), "time_key", how
    )
