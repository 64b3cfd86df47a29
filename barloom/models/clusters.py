"""Cluster tickers by their risk profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast

from barloom.functions import to_agg_columns, to_column_map
from barloom.functions.numbers import has_multiple_values
from barloom.models.fitted import FitResult
from barloom.operators.risk import RISK_COLUMNS
from barloom.scaling.concurrency import run_concurrently
from barloom.scaling.scratch import checkpoint

# Risk measures have extreme outliers, so individual k-means runs converge to very different local optima.
_SEEDS = (1, 2, 3, 4)


def cluster_by_risk(risks: DataFrame, num_clusters: int) -> FitResult:
    """Run k-means on the standardised risk measures and report each ticker's distance to its centroid."""
    tickers = checkpoint(risks.dropna(subset=RISK_COLUMNS))
    z_score_exprs = _build_z_score_exprs(tickers)
    if not z_score_exprs:
        return FitResult(
            tickers.selectExpr("ticker", "0 AS cluster_no", "0D AS distance"),
            {"clusters": []},
        )

    features = array_to_vector(array(*z_score_exprs))
    features_df = tickers.withColumns(to_column_map(**z_score_exprs)).withColumn(
        "features", features
    )
    assignments = _fit_best_model(features_df, num_clusters).transform(features_df)
    mean_exprs = {
        f"mean_{name}": f"avg({name})" for name in [*RISK_COLUMNS, *z_score_exprs]
    }
    # One row per cluster, which bounds the size of both the broadcast and the report.
    centroids = checkpoint(
        assignments.groupBy("prediction")
        .agg(*to_agg_columns(tickers="count(*)", **mean_exprs))
        .withColumns(
            to_column_map(
                cluster_no="row_number() OVER (ORDER BY tickers DESC, prediction) - 1"
            )
        )
    )
    distance_expr = f"sqrt({' + '.join(f'pow({score} - mean_{score}, 2)' for score in z_score_exprs)}) AS distance"
    result_df = assignments.join(broadcast(centroids), "prediction").selectExpr(
        "ticker", "cluster_no", distance_expr
    )
    profiles = centroids.select(
        "cluster_no", "tickers", *(f"mean_{name}" for name in RISK_COLUMNS)
    )
    return FitResult(
        result_df, {"clusters": [profile.asDict() for profile in profiles.collect()]}
    )


def _build_z_score_exprs(tickers: DataFrame) -> dict[str, str]:
    """Return a z-score SQL expression for each risk measure, or an empty dict if there are no tickers."""
    moments = tickers.selectExpr(
        "count(*) AS tickers",
        *(
            f"array(avg({name}), IF({has_multiple_values(name)}, 1 / stddev_pop({name}), 0D)) AS {name}"
            for name in RISK_COLUMNS
        ),
    ).first()
    if not moments.tickers:
        return {}
    return {
        f"{name}_z": f"({name} - {mean}D) * {scale}D"
        for name, (mean, scale) in zip(RISK_COLUMNS, moments[1:])
    }


def _fit_best_model(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit one model per seed and return the one with the most non-empty clusters, then the lowest training cost."""

    def fit_with_seed(seed: int) -> tuple[int, float, int, KMeansModel]:
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=100, tol=1e-3
        ).fit(features_df)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return -num_non_empty, model.summary.trainingCost, seed, model

    return min(
        run_concurrently(
            features_df.sparkSession, *(partial(fit_with_seed, seed) for seed in _SEEDS)
        )
    )[-1]
