"""Spark SQL expression builders.

Each helper takes SQL expressions as strings and returns a SQL string. This keeps the arithmetic readable and
sends a whole expression to the JVM in one call, whereas building a ``Column`` tree costs a dozen calls per
operator. User input and data values are never interpolated into these expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_column_map(**exprs: str) -> dict[str, Column]:
    """Convert named SQL expressions to a mapping for ``DataFrame.withColumns``."""
    return {name: F.expr(expr) for name, expr in exprs.items()}


def to_select_exprs(**exprs: str) -> list[str]:
    """Convert named SQL expressions to aliased strings for ``DataFrame.selectExpr``."""
    return [f"{expr} AS {name}" for name, expr in exprs.items()]


def to_agg_columns(**exprs: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``agg``."""
    return [F.expr(expr) for expr in to_select_exprs(**exprs)]
