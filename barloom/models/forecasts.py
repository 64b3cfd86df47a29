"""Forecast a ticker's direction and volatility from its historical candles.

Examples are split by time to prevent look-ahead bias. An example is used for training only if its whole label
horizon lies before the cut-off, and features are backward-looking only.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from barloom.functions import to_select_exprs, to_column_map
from barloom.functions.numbers import finite
from barloom.models.fitted import FitResult, as_training_set, linear_score
from barloom.operators.candles import DAILY_WINDOW_SPEC
from barloom.scaling.concurrency import run_concurrently
from barloom.scaling.scratch import checkpoint

DEFAULT_CUTOFF = date(2024, 11, 1)

# Window lengths, in candles.
WEEK_DAYS = 7
MONTH_DAYS = 30

# Added to volatilities before dividing or taking logarithms, so that results stay finite for flat tickers.
_VOLATILITY_FLOOR = 1e-4


def forecast_direction(candles: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> FitResult:
    """Predict the probability that the next return is non-negative, using logistic regression."""

    def scale_by_volatility(return_expr: str) -> str:
        return f"tanh(({return_expr}) / (month_volatility + {_VOLATILITY_FLOOR}D))"

    examples = _build_examples(
        candles,
        horizon=1,
        next_up=f"lead(r) OVER ({DAILY_WINDOW_SPEC}) >= 0",
        previous=f"lag(r) OVER ({DAILY_WINDOW_SPEC})",
        week_mean=f"avg(r) OVER {_trailing_window(WEEK_DAYS)}",
        week_close=f"avg(close_price) OVER {_trailing_window(WEEK_DAYS)}",
        month_mean=f"avg(r) OVER {_trailing_window(MONTH_DAYS)}",
        month_volatility=f"stddev_samp(r) OVER {_trailing_window(MONTH_DAYS)}",
        month_ups=f"avg(int(r >= 0)) OVER {_trailing_window(MONTH_DAYS)}",
    )
    features = {
        "last_move": scale_by_volatility("r"),
        "last_sign": "sign(r)",
        "previous_move": scale_by_volatility("previous"),
        "week_drift": scale_by_volatility("week_mean"),
        "month_drift": scale_by_volatility("month_mean"),
        "share_up": "month_ups - 0.5D",
        "gap_to_average": scale_by_volatility(
            "try_divide(close_price, week_close) - 1"
        ),
    }
    train_df, test_df = _train_test_split(examples, ["r", "next_up"], features, cutoff)
    score_expr, metrics = _fit_linear_model(
        train_df, "next_up", list(features), "binomial", untrained="0D"
    )
    predictions = test_df.withColumns(
        to_column_map(
            probability_up=f"1 / (1 + exp(-({score_expr})))", label="double(next_up)"
        )
    )
    if not predictions.isEmpty():
        metrics["auc"], metrics["auc_of_last_return"] = run_concurrently(
            candles.sparkSession,
            lambda: BinaryClassificationEvaluator(
                rawPredictionCol="probability_up"
            ).evaluate(predictions),
            lambda: BinaryClassificationEvaluator(rawPredictionCol="r").evaluate(
                predictions
            ),
        )
    return FitResult(
        predictions.select("ticker", "trade_day", "next_up", "probability_up"), metrics
    )


def forecast_volatility(candles: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> FitResult:
    """Predict the standard deviation of the next seven returns from volatility and range over several lookbacks.

    The regression is in log space. This reduces the influence of outliers and targets the median, which minimises
    the absolute error.
    """

    def log_transform(expr: str) -> str:
        return f"ln({expr} + {_VOLATILITY_FLOOR}D)"

    examples = _build_examples(
        candles.withColumns(
            to_column_map(day_range="try_divide(high_price - low_price, high_price)")
        ),
        horizon=WEEK_DAYS,
        recent_volatility=f"stddev_samp(r) OVER {_trailing_window(WEEK_DAYS)}",
        next_volatility=f"stddev_samp(r) OVER ({DAILY_WINDOW_SPEC} ROWS BETWEEN 1 FOLLOWING AND {WEEK_DAYS} FOLLOWING)",
        month_volatility=f"stddev_samp(r) OVER {_trailing_window(MONTH_DAYS)}",
        long_volatility=f"stddev_samp(r) OVER ({DAILY_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)",
        week_range=f"avg(day_range) OVER {_trailing_window(WEEK_DAYS)}",
        month_range=f"avg(day_range) OVER {_trailing_window(MONTH_DAYS)}",
        last_size="abs(r)",
    )
    input_columns = [
        "recent_volatility",
        "month_volatility",
        "long_volatility",
        "week_range",
        "month_range",
        "last_size",
    ]
    features = {f"log_{name}": log_transform(name) for name in input_columns}
    observed_columns = ["recent_volatility", "next_volatility"]
    train_df, test_df = _train_test_split(examples, observed_columns, features, cutoff)
    label = finite(log_transform("next_volatility"), otherwise="0D")
    score_expr, metrics = _fit_linear_model(
        train_df, label, list(features), "gaussian", untrained="log_month_volatility"
    )
    forecast_expr = finite(
        f"greatest(exp({score_expr}) - {_VOLATILITY_FLOOR}D, 0D)", otherwise="0D"
    )
    predictions = test_df.selectExpr(
        "ticker", "trade_day", *observed_columns, f"{forecast_expr} AS forecast"
    )
    errors = predictions.selectExpr(
        "avg(abs(forecast - next_volatility)) AS mean_absolute_error",
        "avg(abs(recent_volatility - next_volatility)) AS error_of_recent_volatility",
    )
    return FitResult(predictions, {**metrics, **errors.first().asDict()})


def _trailing_window(days: int) -> str:
    return f"({DAILY_WINDOW_SPEC} ROWS BETWEEN {days - 1} PRECEDING AND CURRENT ROW)"


def _build_examples(candles: DataFrame, horizon: int, **column_exprs: str) -> DataFrame:
    """Return candles with a week of history and ``horizon`` later candles, the last of which is dated ``known_on``.

    The additional ``column_exprs`` may reference ``r``, the return as a fraction.
    """
    window_exprs = {
        "day_no": f"row_number() OVER ({DAILY_WINDOW_SPEC})",
        "known_on": f"lead(trade_day, {horizon}) OVER ({DAILY_WINDOW_SPEC})",
    }
    return (
        candles.withColumns(to_column_map(r="daily_return / 100"))
        .withColumns(to_column_map(**window_exprs, **column_exprs))
        .filter(f"day_no >= {WEEK_DAYS} AND known_on IS NOT NULL")
    )


def _train_test_split(
    examples: DataFrame,
    passthrough_columns: list[str],
    features: dict[str, str],
    cutoff: date,
) -> tuple[DataFrame, DataFrame]:
    """Split examples into train and test sets. They are checkpointed because training takes several passes."""
    finite_features = {
        name: finite(expr, otherwise="0D") for name, expr in features.items()
    }
    features_df = checkpoint(
        examples.selectExpr(
            "ticker",
            "trade_day",
            "known_on",
            *passthrough_columns,
            *to_select_exprs(**finite_features),
        )
    )
    cutoff_literal = f"DATE'{cutoff.isoformat()}'"
    return features_df.filter(f"known_on < {cutoff_literal}"), features_df.filter(
        f"trade_day >= {cutoff_literal}"
    )


def _fit_linear_model(
    train_df: DataFrame, label: str, features: list[str], family: str, untrained: str
) -> tuple[str, dict]:
    """Fit a GLM and return its SQL score expression and a summary. Falls back to ``untrained`` unless labels vary."""
    examples = as_training_set(train_df, label, features)
    count, has_distinct_labels = examples.selectExpr(
        "count(*)", "min(label) < max(label)"
    ).first()
    if not has_distinct_labels:
        return untrained, {"training_examples": count}
    model = GeneralizedLinearRegression(family=family, regParam=1e-3).fit(examples)
    weights = dict(zip(features, model.coefficients))
    summary = {
        "training_examples": count,
        "intercept": model.intercept,
        "weights": weights,
    }
    return linear_score(model.intercept, weights), summary
