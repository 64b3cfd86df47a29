"""Jobs that each compute a single family of metrics on the raw feed, avoiding the cost of the full transform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import peer_groups, risk, signals, smoothing
from barloom.operators.bar_metrics import BASIC_COLUMNS, RETURN_SIGN, with_bar_metrics
from barloom.operators.feed import BAR_KEY_COLUMNS
from barloom.operators.indicators import apply_with_indicators
from barloom.plans.readers import read_feed
from barloom.scaling.series import IS_LAST, LENGTH


def basic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-bar metrics: return, range, typical price, relative volume and market cap category.

    All metrics are row-level, so no shuffle is needed.
    """
    metrics_df = with_bar_metrics(read_feed(spark, data_dir).bars)
    return metrics_df.selectExpr(
        *BAR_KEY_COLUMNS, *BASIC_COLUMNS, f"{RETURN_SIGN} AS return_sign"
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-bar and 30-bar moving averages of each ticker's close, and the price's deviation from each.

    One row per valid bar. The short average allows partial windows; the long one requires a full window.
    """
    columns = ["ma_7", "ma_30", "price_change_pct", "price_vs_ma7", "price_vs_ma30"]
    return _compute_indicators(spark, data_dir, columns)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of each ticker's returns over 7 and 30 bars.

    One row per valid bar. Values are fractions; ``volatility_pct`` is the 7-bar value in percent, for charts.
    """
    return _compute_indicators(
        spark, data_dir, ["volatility_7", "volatility_30", "volatility_pct"]
    )


def volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bar's volume with its 7-bar moving average to detect unusual trading.

    One row per valid bar. ``volume_direction`` is ``down`` when the close fell, and sets the volume chart colour.
    """
    return _compute_indicators(
        spark, data_dir, ["volume", "volume_ma_7", "volume_trend", "volume_direction"]
    )


def rsi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index (RSI) and classify it into zones.

    One row per valid bar. An RSI of 70 or above is ``overbought``; 30 or below is ``oversold``.
    """
    return _compute_indicators(spark, data_dir, ["rsi_14", "zone"])


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and Wilder's RSI, as used by charting tools, for every valid bar.

    Weights decay gradually, so unlike rolling indicators these do not jump when an outlier leaves a window.
    """
    return smoothing.smoothed_indicators(read_feed(spark, data_dir))


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trend changes where the 7-bar moving average crosses the 30-bar moving average.

    One row per crossover, ``up`` or ``down``. Averages that touch without crossing produce no signal.
    """
    return signals.find_crossovers(read_feed(spark, data_dir))


def rsi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive overbought or oversold bars into episodes, so that each episode raises one alert.

    One row per episode, with its length, its most extreme RSI and whether it is ongoing.
    """
    return signals.rsi_episodes(read_feed(spark, data_dir))


def sector_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bar's return and valuation with its peer group averages.

    One row per valid bar. Peers are all bars in the feed with the same sector or industry, across all dates.
    """
    bars = read_feed(spark, data_dir).bars
    comparison_df = peer_groups.PeerMeans(bars).compare(bars)
    return comparison_df.selectExpr(
        "record_id", "ticker", "sector", "industry", *peer_groups.PEER_COLUMNS
    )


def group_average_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sector and industry benchmarks used by ``sector_analysis``.

    The bar and ticker counts give the sample size of each mean.
    """
    return peer_groups.compute_group_averages(read_feed(spark, data_dir).bars)


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's cumulative return, running peak and drawdown.

    One row per valid bar, unrounded; the lowest ``drawdown`` is the ticker's ``max_drawdown``.
    """
    drawdowns = read_feed(spark, data_dir).per_ticker(
        ["daily_return"], lambda series: risk.with_drawdown(series).rows
    )
    return drawdowns.selectExpr(
        *BAR_KEY_COLUMNS, "cumulative_return", "peak", "drawdown"
    )


def risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five risk metrics over each ticker's full history.

    The metrics are maximum drawdown, annualised Sharpe ratio, exact 5% value at risk, skewness and excess
    kurtosis. They are null for tickers with fewer than five bars.
    """
    risk_df = read_feed(spark, data_dir).per_ticker(
        ["daily_return"], lambda series: risk.with_risk_metrics(series).rows
    )
    return risk_df.filter(IS_LAST).selectExpr(
        "ticker", f"{LENGTH} AS bars", *risk.RISK_COLUMNS
    )


def approx_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's value at risk, as the 5% and 1% quantiles of its returns, in a single pass.

    Quantile sketches avoid the sort that ``risk_metrics`` requires, so prefer this job for frequent runs.
    """
    return risk.estimate_value_at_risk(read_feed(spark, data_dir).bars)


def _compute_indicators(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> DataFrame:
    return apply_with_indicators(
        read_feed(spark, data_dir),
        lambda series: series.rows.selectExpr(*BAR_KEY_COLUMNS, *columns),
    )
