"""Recursive indicators over a ticker's full history, computed in closed form instead of row by row.

Each is a recurrence ``y[i] = decay * y[i-1] + input[i]``, whose solution is a sum of the inputs weighted by
powers of ``decay``. Within a segment of bars this is a running sum. Earlier segments contribute one initial
state per segment, which is aggregated separately and joined back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from barloom.functions import to_agg_columns, to_select_exprs, to_column_map
from barloom.operators.feed import Feed
from barloom.scaling.joins import lookup_join
from barloom.scaling.scratch import checkpoint
from barloom.scaling.series import LENGTH, POSITION, Series

EMA_SPANS = {"ema_7": 7, "ema_30": 30}
RSI_PERIOD = 14

_DECAY_FACTORS = {
    **{name: 1 - 2 / (span + 1) for name, span in EMA_SPANS.items()},
    "gain": 1 - 1 / RSI_PERIOD,
    "loss": 1 - 1 / RSI_PERIOD,
}

# Small enough that the smallest weight within a segment, about 1e-256, does not underflow a double.
SEGMENT_SIZE = 2048


def smoothed_indicators(feed: Feed, segment_size: int = SEGMENT_SIZE) -> DataFrame:
    """Compute the exponential moving averages ``ema_7`` and ``ema_30`` and Wilder's RSI for every bar."""
    inputs = feed.per_ticker(["close_price"], _build_recurrence_inputs).withColumns(
        to_column_map(
            _stretch=f"({POSITION} - 1) DIV {segment_size}",
            _step=f"({POSITION} - 1) % {segment_size} + 1",
        )
    )

    def build_weight_expr(name: str) -> str:
        return f"pow({_DECAY_FACTORS[name]}D, {segment_size} - _step)"

    def build_recurrence_expr(name: str) -> str:
        running_sum_expr = f"sum({name} * {build_weight_expr(name)}) OVER (PARTITION BY ticker, _stretch ORDER BY _step) / {build_weight_expr(name)}"
        return f"{running_sum_expr} + coalesce(_inherited_{name}, 0D) * pow({_DECAY_FACTORS[name]}D, _step)"

    segment_totals = (
        inputs.filter(f"(_stretch + 1) * {segment_size} < {LENGTH}")
        .groupBy("ticker", "_stretch")
        .agg(
            *to_agg_columns(
                **{
                    name: f"sum({name} * {build_weight_expr(name)})"
                    for name in _DECAY_FACTORS
                }
            )
        )
    )
    smoothed = lookup_join(
        inputs,
        checkpoint(_compute_initial_states(segment_totals, segment_size)),
        ["ticker", "_stretch"],
    ).selectExpr(
        "record_id",
        "ticker",
        "bar_time",
        POSITION,
        *to_select_exprs(
            **{name: build_recurrence_expr(name) for name in _DECAY_FACTORS}
        ),
    )
    rsi_expr = f"IF({POSITION} >= {RSI_PERIOD} AND gain + loss >= 1e-12, 100 * try_divide(gain, gain + loss), NULL)"
    return smoothed.selectExpr(
        "record_id", "ticker", "bar_time", *EMA_SPANS, f"{rsi_expr} AS smoothed_rsi"
    )


def _build_recurrence_inputs(series: Series) -> DataFrame:
    """Build the input terms, seeding each EMA with the first close and the RSI with the mean of the first changes."""
    price_changes = series.rolling(
        1, {"_move": f"close_price - lag(close_price) OVER {series.window()}"}
    )
    weight_expr = f"pow({_DECAY_FACTORS['gain']}D, least({POSITION} - {RSI_PERIOD}, 0)) / {RSI_PERIOD}"
    return price_changes.rows.selectExpr(
        "record_id",
        "ticker",
        "bar_time",
        POSITION,
        LENGTH,
        *to_select_exprs(
            **{
                name: f"close_price * IF({POSITION} = 1, 1D, 2D / {span + 1})"
                for name, span in EMA_SPANS.items()
            },
            gain=f"greatest(_move, 0D) * {weight_expr}",
            loss=f"greatest(-_move, 0D) * {weight_expr}",
        ),
    )


def _compute_initial_states(segment_totals: DataFrame, segment_size: int) -> DataFrame:
    """Compute each segment's initial state. Earlier segments contribute until their weight underflows to 0."""
    max_gap = math.ceil(
        math.log(math.ulp(0.0))
        / (segment_size * math.log(max(_DECAY_FACTORS.values())))
    )
    decayed_sum_exprs = {
        f"_inherited_{name}": f"sum({name} * pow({decay}D, {segment_size} * gap))"
        for name, decay in _DECAY_FACTORS.items()
    }
    return (
        segment_totals.withColumns(
            to_column_map(gap=f"explode(sequence(0, {max_gap}))")
        )
        .withColumns(to_column_map(_stretch="_stretch + 1 + gap"))
        .groupBy("ticker", "_stretch")
        .agg(*to_agg_columns(**decayed_sum_exprs))
    )
