"""Build the datasets for the dashboard's charts and panels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions import to_agg_columns, to_select_exprs, to_column_map
from barloom.functions.dates import SECONDS_PER_DAY, start_of_day
from barloom.functions.numbers import clamp, finite, percent_change
from barloom.functions.text import UNKNOWN_LABEL
from barloom.operators.bar_metrics import RETURN_SIGN, with_daily_return
from barloom.operators.cleaning import clean_quotes
from barloom.operators.indicators import with_indicators
from barloom.operators.periods import distinct_quotes, explode_latest_periods
from barloom.scaling.concurrency import run_concurrently
from barloom.scaling.hot_keys import find_hot_keys
from barloom.scaling.joins import lookup_join
from barloom.scaling.numbering import first_per_key
from barloom.scaling.scratch import checkpoint, stage
from barloom.scaling.series import Series, apply_per_series
from barloom.sources.schemas import PRICES

CHART_COLUMNS = {
    "period_code": "string",
    "quote_id": "bigint",
    "symbol": "string",
    "trade_date": "date",
    **dict.fromkeys(PRICES, "double"),
    "volume": "bigint",
    "ma_7": "double",
    "ma_30": "double",
    "volume_direction": "string",
    "rsi_14": "double",
    "trend_close": "double",
    "volatility_pct": "double",
    "daily_return": "double",
    "return_sign": "string",
    "volume_ma_7": "double",
}

STATISTIC_COLUMNS = {
    **dict.fromkeys(
        [
            "last_close",
            "period_return",
            "period_high",
            "period_low",
            "avg_volume",
            "volatility",
        ],
        "double",
    ),
    "data_points": "bigint",
    "last_return": "double",
}
BIN_COLUMNS = {"bin_no": "bigint", "bin_start": "double", "bars": "bigint"}

# Bin width of the return histogram, in percentage points.
BIN_WIDTH = 0.5

# The heat map's colour scale is clamped to plus or minus this return, in percent.
HEAT_LIMIT = 5

_SECONDS = "double(unix_seconds(bar_time))"

_TREND_AGGREGATES = {
    "_points": "count(*)",
    "_earliest": "min(bar_time)",
    "_latest": "max(bar_time)",
    "_lowest": "min(close_price)",
    "_highest": "max(close_price)",
    "_time_sum": f"sum({_SECONDS})",
    "_mean_close": "avg(close_price)",
    "_time_variance": f"var_pop({_SECONDS})",
    "_covariance": f"covar_pop({_SECONDS}, close_price)",
}
_SLOPE = (
    "CASE WHEN _points <= 2 OR _earliest = _latest THEN NULL WHEN _lowest = _highest THEN 0D "
    "ELSE try_divide(_covariance, _time_variance) END"
)
_TREND_EXPRS = {
    "trend_close": finite(
        f"_mean_close + {_SLOPE} * (({_SECONDS} * _points - _time_sum) / _points)"
    ),
    "slope_per_day": finite(f"{_SLOPE} * {SECONDS_PER_DAY}"),
}


def build_period_bars(history: DataFrame) -> DataFrame:
    """Return each valid quote with its daily return, once for each of the seven periods that contains it."""
    return explode_latest_periods(
        with_daily_return(clean_quotes(distinct_quotes(history))), history
    )


def build_chart_series(history: DataFrame) -> DataFrame:
    """Compute ``CHART_COLUMNS`` per symbol and period, treating each period as an independent batch."""

    def compute_chart_columns(series: Series) -> DataFrame:
        enriched = with_indicators(series).with_totals(**_TREND_AGGREGATES)
        return enriched.derive(return_sign=RETURN_SIGN, **_TREND_EXPRS).rows.selectExpr(
            *CHART_COLUMNS
        )

    bars, hot_keys = run_concurrently(
        history.sparkSession,
        lambda: build_period_bars(history),
        lambda: find_hot_keys(history, ["symbol"]),
    )
    return apply_per_series(
        bars,
        ["symbol", "period_code"],
        ["trade_date", "quote_id"],
        compute_chart_columns,
        hot_keys,
    )


def build_dashboard_panels(history: DataFrame) -> DataFrame:
    """Build all dashboard panels per symbol and period from the same set of valid quotes.

    ``panel`` identifies the row type: ``series``, ``statistics`` or ``histogram``. Every symbol in the history also
    gets one ``refreshed`` marker row, which supersedes its previous panels even if it has no new ones.
    """
    series = stage(build_chart_series(history))
    group_keys = ["symbol", "period_code"]
    last_return = "max(struct(trade_date, quote_id, daily_return)).daily_return"
    timestamped = series.withColumns(to_column_map(bar_time=start_of_day("trade_date")))
    summaries = {
        "statistics": compute_key_statistics(
            timestamped, group_keys, "quote_id", last_return=last_return
        ).drop("last_time"),
        "histogram": _bin_returns(series, group_keys, BIN_WIDTH),
        "refreshed": history.select("symbol").distinct(),
    }
    panels = series.withColumns(to_column_map(panel="'series'"))
    for name, df in summaries.items():
        panels = panels.unionByName(
            df.withColumns(to_column_map(panel=f"'{name}'")), allowMissingColumns=True
        )
    return panels


def with_trend(bars: DataFrame) -> DataFrame:
    """Add each ticker's least-squares trend of close price over time, without shuffling the bars."""
    trend_stats = checkpoint(
        bars.groupBy("ticker").agg(*to_agg_columns(**_TREND_AGGREGATES))
    )
    return lookup_join(bars, trend_stats, ["ticker"]).selectExpr(
        *bars.columns, *to_select_exprs(**_TREND_EXPRS)
    )


def compute_key_statistics(
    bars: DataFrame, keys: list[str], tiebreaker_col: str, **extra_aggs: str
) -> DataFrame:
    """Compute the statistics panel per key. All aggregates are mergeable, so this also works on a stream."""
    last_close = f"max(struct(bar_time, {tiebreaker_col}, close_price)).close_price"
    first_open = f"min(struct(bar_time, {tiebreaker_col}, open_price)).open_price"
    return bars.groupBy(*keys).agg(
        *to_agg_columns(
            last_time="max(bar_time)",
            last_close=last_close,
            period_return=percent_change(last_close, first_open),
            period_high="max(high_price)",
            period_low="min(low_price)",
            avg_volume="avg(volume)",
            volatility="stddev_samp(daily_return)",
            data_points="count(*)",
            **extra_aggs,
        )
    )


def compute_sector_heatmap(bars: DataFrame) -> DataFrame:
    """Average the tickers' latest returns by sector and add that mean clamped to the colour scale."""
    return (
        first_per_key(bars, ["ticker"], "bar_time DESC, record_id DESC")
        .filter(f"sector IS DISTINCT FROM '{UNKNOWN_LABEL}'")
        .groupBy("sector")
        .agg(*to_agg_columns(tickers="count(*)", avg_return="avg(daily_return)"))
        .withColumns(to_column_map(heat=clamp("avg_return", -HEAT_LIMIT, HEAT_LIMIT)))
    )


def compute_return_histogram(bars: DataFrame, bin_width: float) -> DataFrame:
    """Compute each ticker's count and share of returns per bin of ``bin_width`` percentage points."""
    if not bin_width > 0:
        raise ValueError(f"bin_width must be positive; got {bin_width!r}")
    share = "bars / sum(bars) OVER (PARTITION BY ticker)"
    return _bin_returns(bars, ["ticker"], bin_width).withColumns(
        to_column_map(share=share)
    )


def _bin_returns(bars: DataFrame, keys: list[str], bin_width: float) -> DataFrame:
    width_literal = f"{float(bin_width)}D"
    binned = bars.selectExpr(*keys, f"floor(daily_return / {width_literal}) AS bin_no")
    return binned.groupBy(*keys, "bin_no").agg(
        *to_agg_columns(bin_start=f"bin_no * {width_literal}", bars="count(*)")
    )
