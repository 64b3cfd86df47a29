"""Jobs that fit models to the raw feed.

Training jobs write their ``predictions`` to ``output_dir``, with a report on the model and its evaluation metrics.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.models import anomalies, clusters, forecasts, peers, robust_trend, sectors
from barloom.models.fitted import FitResult
from barloom.plans.metrics import risk_metrics
from barloom.plans.readers import read_feed
from barloom.sources.outputs import Output


def direction_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = forecasts.DEFAULT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of a non-negative next-day return, for each ticker and day from ``cutoff`` on.

    A logistic regression is trained on earlier days only. The report compares its AUC with a last-return baseline.
    """
    fit_result = forecasts.forecast_direction(
        read_feed(spark, data_dir).candles(), cutoff
    )
    return _publish_predictions(
        fit_result, Output(spark, output_dir, "direction_model")
    )


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = forecasts.DEFAULT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast volatility over the next seven days, for each ticker and day from ``cutoff`` on.

    A regression is trained on earlier days only. The report compares its error with a naive previous-week baseline.
    """
    fit_result = forecasts.forecast_volatility(
        read_feed(spark, data_dir).candles(), cutoff
    )
    return _publish_predictions(
        fit_result, Output(spark, output_dir, "volatility_forecast")
    )


def risk_clusters(
    spark: SparkSession, data_dir: str, groups: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Assign tickers to ``groups`` clusters using k-means on their five risk metrics.

    ``distance`` measures how far a ticker is from its cluster centroid. The report describes each cluster.
    """
    fit_result = clusters.cluster_by_risk(risk_metrics(spark, data_dir), groups)
    return _publish_predictions(fit_result, Output(spark, output_dir, "risk_clusters"))


def sector_inference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer a sector for each unlabelled ticker, choosing the one whose daily returns it tracks most closely.

    Labelled tickers are also predicted, with their own label held out, to compute the accuracy in the report.
    """
    fit_result = sectors.infer_sectors(read_feed(spark, data_dir).candles())
    return _publish_predictions(
        fit_result, Output(spark, output_dir, "sector_inference")
    )


def approx_nearest_peers(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Find each ticker's ``limit`` most correlated peers over the last 30 days, as possible substitutes or hedges.

    The search is approximate and may miss the nearest neighbour, but every reported correlation is exact.
    """
    return peers.find_nearest_peers(read_feed(spark, data_dir).candles(), limit)


def robust_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust trend line to each ticker's closes using least absolute deviations.

    One row per ticker with more than two days.
    """
    return robust_trend.fit_robust_trends(read_feed(spark, data_dir).candles())


def bar_anomaly_scores(
    spark: SparkSession, data_dir: str, alert_from: float = 8.0
) -> DataFrame:
    """Detect bars that pass validation but are outliers in price change, price level, range or volume.

    One row per valid bar, with a robust z-score per signal. The largest is the ``anomaly_score`` and determines the
    ``cause``; ``is_alert`` is set when the score is at least ``alert_from``.
    """
    return anomalies.score_anomalies(read_feed(spark, data_dir), alert_from)


def _publish_predictions(fit_result: FitResult, output: Output) -> DataFrame:
    predictions = output.publish("predictions", fit_result.rows)
    output.report(**fit_result.quality)
    return predictions
