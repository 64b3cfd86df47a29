"""Detect bars that pass validation but are anomalous for their ticker."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from barloom.functions import to_agg_columns, to_column_map
from barloom.functions.dates import SECONDS_PER_DAY
from barloom.operators.feed import BAR_KEY_COLUMNS, Feed
from barloom.scaling.concurrency import run_concurrently
from barloom.scaling.joins import lookup_join
from barloom.scaling.scratch import checkpoint
from barloom.scaling.series import POSITION, Series
from barloom.sources.schemas import PRICES

MIN_BARS = 20

_RECENT_BARS = 5


class _Signal(NamedTuple):
    """A monitored metric, on a logarithmic scale.

    ``least_spread`` keeps a flat or thinly traded ticker from alerting on its first ordinary tick.
    """

    name: str
    formula: str
    least_spread: float


_SIGNALS = [
    _Signal("move", "ln((close_price + 1e-4) / (open_price + 1e-4))", 0.002),
    _Signal(
        "gap",
        "ln((close_price + 1e-4) / (recent_close + 1e-4)) / sqrt(weeks_passed)",
        0.005,
    ),
    _Signal("range", "ln((high_price + 1e-4) / (low_price + 1e-4))", 0.005),
    _Signal("volume", "ln(volume + 100D)", 0.25),
]

# The distance between the 10th and 90th percentile of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.5631


def score_anomalies(feed: Feed, alert_threshold: float) -> DataFrame:
    """Score each bar by the largest robust z-score of its signals, and report that signal as the ``cause``.

    A ticker's baseline is the median and interdecile range of each signal, which are robust to the anomalies
    themselves. A ticker with fewer than ``MIN_BARS`` bars falls back to the market-wide baseline.
    """
    signals_df = checkpoint(feed.per_ticker([*PRICES, "volume"], _compute_signals))
    decile_exprs = {
        f"usual_{s.name}": f"percentile_approx({s.name}, array(0.1, 0.5, 0.9), 2000)"
        for s in _SIGNALS
    }
    ticker_deciles = (
        signals_df.groupBy("ticker")
        .agg(*to_agg_columns(bars="count(*)", **decile_exprs))
        .filter(f"bars >= {MIN_BARS}")
    )
    ticker_baselines, market_baseline = run_concurrently(
        signals_df.sparkSession,
        lambda: checkpoint(ticker_deciles),
        signals_df.agg(*to_agg_columns(**decile_exprs)).first,
    )
    score_expr = (
        f"greatest({', '.join(f'abs({signal.name}_z)' for signal in _SIGNALS)})"
    )
    cause_clauses = " ".join(
        f"WHEN abs({signal.name}_z) THEN '{signal.name}'" for signal in _SIGNALS
    )
    return (
        lookup_join(signals_df, ticker_baselines, ["ticker"])
        .withColumns(
            {
                name: coalesce(name, lit(market_baseline[name]).cast("array<double>"))
                for name in decile_exprs
            }
        )
        .selectExpr(
            *BAR_KEY_COLUMNS,
            *(f"{_z_score(signal)} AS {signal.name}_z" for signal in _SIGNALS),
        )
        .withColumns(to_column_map(anomaly_score=score_expr))
        .withColumns(to_column_map(cause=f"CASE anomaly_score {cause_clauses} END"))
        .withColumns(
            to_column_map(
                is_alert=f"(anomaly_score >= {float(alert_threshold)}D) IS TRUE"
            )
        )
    )


def _compute_signals(series: Series) -> DataFrame:
    """Compute each bar's signals. Gaps use the median recent close, which is robust to one bad or duplicate bar.

    Price volatility scales with the square root of time, so a break in trading allows for a wider gap.
    """
    lags = range(1, _RECENT_BARS + 1)
    lagged_closes = ", ".join(
        f"lag(close_price, {lag}) OVER {series.window()}" for lag in lags
    )
    elapsed_seconds = f"unix_seconds(bar_time) - min(unix_seconds(bar_time)) OVER {series.window(_RECENT_BARS + 1)}"
    with_history = series.rolling(
        _RECENT_BARS,
        {
            "closes": f"sort_array(array({lagged_closes}), false)",
            "seconds": elapsed_seconds,
        },
    ).derive(
        recent_close=f"closes[least({POSITION} - 1, {_RECENT_BARS}) DIV 2]",
        weeks_passed=f"greatest(seconds / {7 * SECONDS_PER_DAY}, 1)",
    )
    return with_history.rows.selectExpr(
        *BAR_KEY_COLUMNS, *(f"{signal.formula} AS {signal.name}" for signal in _SIGNALS)
    )


def _z_score(signal: _Signal) -> str:
    p10, median, p90 = (f"usual_{signal.name}[{i}]" for i in range(3))
    return f"({signal.name} - {median}) / greatest(({p90} - {p10}) / {_NORMAL_INTERDECILE_RANGE}D, {signal.least_spread}D)"
