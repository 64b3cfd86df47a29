"""Extract quotes for requested tickers and transform them into facts.

A load is an independent batch for one ticker in one request. Loads that select the same quotes produce the
same facts, and only the earliest can insert them, so each distinct date window is transformed once regardless
of how often it is requested.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.functions import to_agg_columns, to_select_exprs, to_column_map
from barloom.operators.bar_metrics import with_daily_return
from barloom.operators.cleaning import clean_quotes
from barloom.operators.extraction import PERIOD_LOOKUP_KEYS, join_quotes_in_range
from barloom.operators.indicators import with_indicators
from barloom.operators.periods import distinct_quotes, with_period_bounds
from barloom.operators.requests import REQUEST_ORDER, explode_request_items
from barloom.scaling.joins import lookup_join
from barloom.scaling.numbering import first_per_key
from barloom.scaling.scratch import checkpoint
from barloom.scaling.series import apply_per_series
from barloom.warehouse.facts import (
    MEASURES_IN_RANGE,
    MEASURES,
    REPORTED_MEASURES,
    with_fact_indicators,
)

_WINDOW_KEY = ["symbol", "period_code", "last_date"]


@dataclass(frozen=True)
class RequestLoads:
    """The date window of each requested symbol and period (``asks``) and the valid ``bars`` per distinct window."""

    asks: DataFrame
    bars: DataFrame

    @staticmethod
    def extract(symbols: DataFrame, history: DataFrame) -> RequestLoads:
        """Resolve the output of ``explode_requested_symbols`` against vendor history and validate the selected quotes."""

        def build_valid_bars(quotes: DataFrame) -> DataFrame:
            return with_daily_return(clean_quotes(distinct_quotes(quotes))).drop(
                "ticker", "bar_time"
            )

        requested_periods = symbols.groupBy(*PERIOD_LOOKUP_KEYS).agg(
            *to_agg_columns(earliest=f"min(struct({REQUEST_ORDER}))")
        )
        resolved_periods = checkpoint(
            with_period_bounds(requested_periods, history).filter(
                "last_date IS NOT NULL"
            )
        )
        windows = resolved_periods.groupBy(*_WINDOW_KEY, "first_date").agg(
            *to_agg_columns(earliest="min(earliest)")
        )
        return RequestLoads(
            resolved_periods,
            checkpoint(join_quotes_in_range(windows, history, build_valid_bars)),
        )

    def candidates(self) -> DataFrame:
        """Return one candidate fact per ticker, day and period, from the earliest load with in-range measures."""
        enriched_bars = apply_per_series(
            self.bars,
            _WINDOW_KEY,
            ["trade_date", "quote_id"],
            lambda series: with_fact_indicators(with_indicators(series)),
        )
        deduped = first_per_key(
            enriched_bars.filter(MEASURES_IN_RANGE),
            ["symbol", "trade_date", "period_code"],
            "earliest, quote_id",
        )
        alias_exprs = to_select_exprs(
            ticker_symbol="symbol",
            trade_day="trade_date",
            source_id="earliest.request_id",
        )
        return deduped.selectExpr(*alias_exprs, "period_code", *MEASURES)

    def report(self, requests: DataFrame, inserted_facts: DataFrame) -> DataFrame:
        """Return the status, error code and loaded record count of each request item."""
        windows_with_bars = (
            self.bars.select(*_WINDOW_KEY)
            .distinct()
            .withColumns(to_column_map(has_bars="true"))
        )
        outcomes = checkpoint(
            self.asks.join(windows_with_bars, _WINDOW_KEY, "left").select(
                *PERIOD_LOOKUP_KEYS, "last_date", "has_bars"
            )
        )
        insert_counts = (
            inserted_facts.selectExpr(
                "source_id AS request_id", "ticker_symbol AS symbol"
            )
            .groupBy("request_id", "symbol")
            .agg(*to_agg_columns(written="count(*)"))
        )
        error_expr = (
            "CASE WHEN symbol = '' THEN 'ticker_required' WHEN last_date IS NULL THEN 'no_data' "
            "WHEN has_bars IS NULL THEN 'no_valid_records' END"
        )
        return (
            lookup_join(explode_request_items(requests), outcomes, PERIOD_LOOKUP_KEYS)
            .join(insert_counts, ["request_id", "symbol"], "left")
            .selectExpr(
                "request_id",
                "item_no",
                *to_select_exprs(
                    ticker="symbol",
                    status=f"IF({error_expr} IS NULL, 'success', 'failed')",
                    error_code=error_expr,
                    loaded_records=f"IF({error_expr} IS NULL, IF(is_first, coalesce(written, 0L), 0L), NULL)",
                ),
            )
        )


def get_requested_facts(facts: DataFrame) -> DataFrame:
    """Select the natural keys, reported measures and originating request ID of facts loaded by requests."""
    return facts.selectExpr(
        "ticker_symbol",
        "trade_day",
        "period_code",
        "source_id AS request_id",
        *REPORTED_MEASURES,
    )
