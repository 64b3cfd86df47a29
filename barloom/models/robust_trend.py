"""Fit price trends by least absolute deviations (LAD), which is robust to a few extreme closes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from barloom.functions import to_agg_columns

# Bisection stops once the remaining slope uncertainty moves the line by at most this fraction of the mean close.
_TOLERANCE = 1e-8


def fit_robust_trends(candles: DataFrame) -> DataFrame:
    """Fit a trend line to each ticker's daily closes and report its mean absolute residual.

    The fit needs about forty passes over a ticker's candles. There is at most one per day, so they are
    aggregated into one row and fitted in memory, instead of being shuffled forty times.
    """

    # Nested so that it is pickled by value and this package need not be installed on the executors.
    @pandas_udf("start_value double, slope_per_day double, mean_abs_error double")
    def fit_lines(day_arrays: pd.Series, close_arrays: pd.Series) -> pd.DataFrame:
        def fit_line(
            days: np.ndarray, closes: np.ndarray
        ) -> tuple[float, float, float]:
            # The optimal intercept for a slope is the median residual, and the error is convex in the slope: the
            # slope is too low if and only if the upper half of the residuals lies later than the lower half.
            x = days.astype(np.float64) - days.min()
            half = len(days) // 2
            slope = 0.0
            step = np.ptp(closes) / 2
            slope_tolerance = _TOLERANCE * closes.mean() / x.max()
            while step > slope_tolerance:
                x_by_residual = x[np.argsort(closes - slope * x)]
                slope += step * np.sign(
                    x_by_residual[-half:].sum() - x_by_residual[:half].sum()
                )
                step /= 2
            residuals = closes - slope * x
            intercept = np.median(residuals)
            return intercept, slope, np.abs(residuals - intercept).mean()

        lines = [
            fit_line(days, closes) for days, closes in zip(day_arrays, close_arrays)
        ]
        return pd.DataFrame(
            lines, columns=["start_value", "slope_per_day", "mean_abs_error"]
        )

    points_expr = (
        "sort_array(collect_list(struct(unix_date(trade_day) AS day, close_price)))"
    )
    return (
        candles.groupBy("ticker")
        .agg(
            *to_agg_columns(
                days="count(*)", first_day="min(trade_day)", points=points_expr
            )
        )
        .where("days > 2")
        .withColumn("line", fit_lines("points.day", "points.close_price"))
        .select("ticker", "days", "first_day", "line.*")
    )
