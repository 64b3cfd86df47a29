"""Result type and helpers shared by the models."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class FitResult:
    """A model's output rows and quality metrics."""

    rows: DataFrame
    quality: dict[str, Any]


def as_training_set(examples: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Convert examples to the ``label`` and ``features`` columns that MLlib estimators expect."""
    assembled = examples.selectExpr(
        f"double({label}) AS label", f"array({', '.join(features)}) AS features"
    )
    return assembled.withColumn("features", array_to_vector("features"))


def linear_score(intercept: float, weights: dict[str, float]) -> str:
    """Render a linear model as a SQL expression, so that scoring is an ordinary projection."""
    return " + ".join(
        [
            f"{float(intercept)}D",
            *(f"{float(weight)}D * {name}" for name, weight in weights.items()),
        ]
    )
