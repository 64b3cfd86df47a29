"""Drawdowns and full-history risk metrics for return series."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions import to_agg_columns, to_column_map
from barloom.functions.numbers import finite, is_finite, round_result
from barloom.scaling.series import LENGTH, Series

RISK_COLUMNS = [
    "max_drawdown",
    "sharpe_ratio",
    "value_at_risk_5",
    "return_skewness",
    "return_kurtosis",
]

MIN_BARS = 5
TRADING_DAYS_PER_YEAR = 252
VAR_QUANTILE = 0.05

# With 61 days the 5th percentile falls exactly on the fourth-lowest return.
BACKTEST_DAYS = 61


def with_drawdown(series: Series) -> Series:
    """Add the compounded ``cumulative_return``, its running ``peak`` and the ``drawdown`` from that peak.

    Requires a ``daily_return`` column, in percent. The peak starts at the first bar's value, not at 1.
    """
    return series.compounded("_growth", "1 + daily_return / 100", peak="_peak").derive(
        cumulative_return=f"IF({is_finite('_peak')}, _growth, NULL)",
        peak=finite("_peak"),
        drawdown=finite("try_divide(_growth - _peak, _peak)"),
    )


def with_risk_metrics(series: Series, rounded: bool = True) -> Series:
    """Add the series' ``RISK_COLUMNS`` to each of its rows; null for fewer than ``MIN_BARS`` bars.

    The Sharpe ratio is annualised and assumes a zero risk-free rate. Skewness and excess kurtosis are
    bias-corrected sample statistics, whereas Spark's aggregates return population statistics.
    """
    with_stats = with_drawdown(
        series.derive(_fraction="daily_return / 100")
    ).with_quantile(
        "_tail",
        "_fraction",
        VAR_QUANTILE,
        _deepest="min(drawdown)",
        _worst="min(_fraction)",
        _best="max(_fraction)",
        _mean="avg(_fraction)",
        _deviation="stddev_samp(_fraction)",
        _skewness="skewness(_fraction)",
        _kurtosis="kurtosis(_fraction)",
    )
    n = f"double({LENGTH})"

    def zero_if_constant(expr: str) -> str:
        return f"IF(_worst < _best, {expr}, 0D)"

    metric_exprs = {
        "max_drawdown": "_deepest",
        "sharpe_ratio": zero_if_constant(
            f"try_divide(_mean, _deviation) * sqrt({TRADING_DAYS_PER_YEAR})"
        ),
        "value_at_risk_5": "_tail",
        "return_skewness": zero_if_constant(
            f"try_divide(_skewness * sqrt({n} * ({n} - 1)), {n} - 2)"
        ),
        "return_kurtosis": zero_if_constant(
            f"try_divide((({n} + 1) * _kurtosis + 6) * ({n} - 1), ({n} - 2) * ({n} - 3))"
        ),
    }
    with_metrics = with_stats.derive(
        **{
            name: f"IF({LENGTH} >= {MIN_BARS}, {expr}, NULL)"
            for name, expr in metric_exprs.items()
        }
    )
    finalize_metric = round_result if rounded else finite
    return with_metrics.derive(**{name: finalize_metric(name) for name in RISK_COLUMNS})


def estimate_value_at_risk(bars: DataFrame) -> DataFrame:
    """Estimate each ticker's 5% and 1% return quantiles from one mergeable sketch, with a rank error of 0.01%."""
    return (
        bars.groupBy("ticker")
        .agg(
            *to_agg_columns(
                bars="count(*)",
                tails="percentile_approx(daily_return / 100, array(0.05, 0.01), 10000)",
            )
        )
        .filter(f"bars >= {MIN_BARS}")
        .selectExpr(
            "ticker",
            "bars",
            "tails[0] AS value_at_risk_5",
            "tails[1] AS value_at_risk_1",
        )
    )


def backtest_value_at_risk(candles: DataFrame) -> DataFrame:
    """Compute the frequency and mean size of each ticker's VaR breaches: returns below the trailing 5th percentile."""
    lookback_window = f"PARTITION BY ticker ORDER BY trade_day ROWS BETWEEN {BACKTEST_DAYS} PRECEDING AND 1 PRECEDING"
    quantile_index = round(VAR_QUANTILE * (BACKTEST_DAYS - 1))
    return (
        candles.withColumns(
            to_column_map(
                history=f"collect_list(daily_return) OVER ({lookback_window})"
            )
        )
        .filter(f"size(history) = {BACKTEST_DAYS}")
        .selectExpr(
            "ticker", f"sort_array(history)[{quantile_index}] - daily_return AS excess"
        )
        .groupBy("ticker")
        .agg(
            *to_agg_columns(
                days_tested="count(*)",
                breaches="count_if(excess > 0)",
                breach_rate="count_if(excess > 0) / count(*)",
                mean_excess="avg(excess) FILTER (WHERE excess > 0)",
            )
        )
    )
