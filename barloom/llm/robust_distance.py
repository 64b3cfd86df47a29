"""Mahalanobis distances from minimum covariance determinant (MCD) estimates, fitted per group without sampling.

The MCD estimate is the mean and covariance of the fixed-size subset whose covariance has the smallest determinant.
It is approximated by concentration steps (C-steps): select the rows nearest to the current estimate and refit on them
(Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator", 1999).

A step never sorts or collects a group's rows. Each task aggregates moments into narrow distance bins, and the nearest
fraction is computed from the bin totals, with a partial weight for the boundary bin. A floor on each variance keeps
the covariance invertible when most rows are identical, and prevents noise from being flagged in very small groups.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log1p, min_by, struct

from barloom.functions import to_agg_columns
from barloom.scaling.joins import fits_broadcast, lookup_join
from barloom.scaling.scratch import stage

_BINS_PER_LOG_UNIT = 64
_ESTIMATE_SCHEMA = "cohort string, start int, center array<double>, whitening array<double>, log_det double, gain double"


@dataclass(frozen=True)
class ConcentrationSettings:
    """Settings for the concentration steps. ``support`` is the fraction of rows used to fit each estimate.

    Iteration stops when no log determinant decreases by more than ``tolerance``, or after ``max_steps``.
    """

    support: float = 0.75
    tolerance: float = 0.01
    max_steps: int = 10

    def __post_init__(self) -> None:
        if not 0.5 <= self.support < 1 or self.max_steps < 1:
            raise ValueError(
                "support must be at least 0.5 and below 1, and max_steps positive"
            )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the Wilson-Hilferty approximation of the chi-square quantile with ``dof`` degrees of freedom."""
    variance = 2 / (9 * dof)
    return dof * NormalDist(1 - variance, variance**0.5).inv_cdf(probability) ** 3


def fit_estimates(
    features_df: DataFrame,
    stddev_floors: Mapping[str, float],
    settings: ConcentrationSettings = ConcentrationSettings(),
) -> DataFrame:
    """Fit a ``center`` and a row-major ``whitening`` matrix for each ``cohort`` of the materialized ``features_df``.

    ``stddev_floors`` maps each feature column, which must hold finite doubles, to the standard deviation added to
    regularize it. Concentration steps run from two initializations, medians and means. The better result is
    refitted on all rows within its 97.5% tolerance ellipsoid.
    """
    estimates_df = stage(_initial_estimates(features_df, stddev_floors))
    use_broadcast = fits_broadcast(estimates_df)
    for _ in range(settings.max_steps):
        estimates_df = stage(
            _run_concentration_step(
                with_distances(features_df, estimates_df, stddev_floors, use_broadcast),
                stddev_floors,
                settings.support,
            )
        )
        if estimates_df.filter(col("gain") > settings.tolerance).isEmpty():
            break
    best_estimate = min_by(
        struct(*estimates_df.columns), struct(F.round("log_det", 9), "start")
    ).alias("best")
    best_df = stage(estimates_df.groupBy("cohort").agg(best_estimate).select("best.*"))
    is_inlier = col("distance2") <= chi_square_quantile(0.975, len(stddev_floors))
    return stage(
        _run_concentration_step(
            with_distances(features_df, best_df, stddev_floors, use_broadcast).filter(
                is_inlier
            ),
            stddev_floors,
            1.0,
            0.975,
        )
    )


def with_distances(
    features_df: DataFrame,
    estimates_df: DataFrame,
    stddev_floors: Mapping[str, float],
    use_broadcast: bool | None = None,
) -> DataFrame:
    """Join rows to their cohort's estimates and add ``distance2``, the squared distance (null if unmatched)."""
    centered = [
        f"({name} - center[{index}])" for index, name in enumerate(stddev_floors)
    ]
    whitened = [
        " + ".join(
            f"whitening[{row * len(stddev_floors) + column}] * {centered[column]}"
            for column in range(row + 1)
        )
        for row in range(len(stddev_floors))
    ]
    sum_of_squares = " + ".join(f"pow({value}, 2)" for value in whitened)
    return lookup_join(
        features_df, estimates_df, ["cohort"], small=use_broadcast
    ).withColumn("distance2", expr(sum_of_squares))


def _initial_estimates(
    features_df: DataFrame, stddev_floors: Mapping[str, float]
) -> DataFrame:
    def build_estimate_sql(
        start_id: int, center_template: str, scale_template: str
    ) -> str:
        centers = ", ".join(center_template.format(x=name) for name in stddev_floors)
        whitening = [
            (
                f"1 / hypot({scale_template.format(x=a)}, {stddev_floors[a]}D)"
                if a == b
                else "0D"
            )
            for a in stddev_floors
            for b in stddev_floors
        ]
        return f"struct({start_id} AS start, array({centers}) AS center, array({', '.join(whitening)}) AS whitening)"

    quartiles = "percentile_approx({x}, array(0.25, 0.5, 0.75), 200)"
    robust_sql = build_estimate_sql(
        0, f"{quartiles}[1]", f"({quartiles}[2] - {quartiles}[0]) / 1.349"
    )
    classical_sql = build_estimate_sql(1, "avg({x})", "stddev_pop({x})")
    estimates_df = features_df.groupBy("cohort").agg(
        *to_agg_columns(starts=f"array({robust_sql}, {classical_sql})")
    )
    return estimates_df.selectExpr(
        "cohort", "inline(starts)", "double('inf') AS log_det"
    )


def _run_concentration_step(
    distances_df: DataFrame,
    stddev_floors: Mapping[str, float],
    fraction: float,
    coverage: float | None = None,
) -> DataFrame:
    """Refit on the nearest ``fraction`` of rows. ``coverage`` is the central fraction of the cohort they represent."""
    terms = ["1D", *stddev_floors]
    sums_sql = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    distance_bin = floor(log1p("distance2") * _BINS_PER_LOG_UNIT).alias("bin")
    moment_aggs = to_agg_columns(sums=f"array({sums_sql})", before="max(log_det)")
    bins_df = distances_df.groupBy("cohort", "start", distance_bin).agg(*moment_aggs)
    floor_variances = np.diag(np.square(list(stddev_floors.values())))
    correction = _consistency_factor(coverage or fraction, len(stddev_floors))

    def fit_group(table: pa.Table) -> pa.Table:
        bin_sums = np.stack(table.sort_by("bin")["sums"].to_numpy())
        counts = bin_sums[:, 0]
        weights = np.clip(
            (np.ceil(fraction * counts.sum()) - (np.cumsum(counts) - counts)) / counts,
            0,
            1,
        )
        moments = np.zeros((len(terms), len(terms)))
        moments[np.triu_indices(len(terms))] = weights @ bin_sums / (weights @ counts)
        moments += np.triu(moments, 1).T
        center = moments[0, 1:]
        cholesky = np.linalg.cholesky(
            correction * (moments[1:, 1:] - np.outer(center, center)) + floor_variances
        )
        log_det = 2 * np.log(np.diag(cholesky)).sum()
        return pa.table(
            {
                "cohort": table["cohort"][:1],
                "start": table["start"][:1],
                "center": [center],
                "whitening": [np.linalg.inv(cholesky).ravel()],
                "log_det": [log_det],
                "gain": [table["before"][0].as_py() - log_det],
            }
        )

    return bins_df.groupBy("cohort", "start").applyInArrow(fit_group, _ESTIMATE_SCHEMA)


def _consistency_factor(coverage: float, dof: int) -> float:
    """Return the factor that corrects the covariance underestimate caused by truncating a normal distribution."""
    variance = 2 / (9 * (dof + 2))
    scaled_cutoff = chi_square_quantile(coverage, dof) / (dof + 2)
    return coverage / NormalDist(1 - variance, variance**0.5).cdf(
        scaled_cutoff ** (1 / 3)
    )
