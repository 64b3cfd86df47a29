"""Skew-aware window computations that stay exact and parallel regardless of series length.

A standard window processes each series in one task. That is the cheapest plan for most tickers, but it does not
scale when one ticker accounts for a third of the feed. ``apply_per_series`` detects hot keys first, then runs the
same computation with two strategies:

* ``Series``: regular series use one shuffle and standard window functions.
* ``SplitSeries``: oversized series are sorted across the cluster, numbered and split into blocks. Rolling windows
  use overlapping rows from preceding blocks; cumulative values start from an aggregate of all preceding blocks.

Both strategies add each row's 1-based ``POSITION`` and the ``LENGTH`` of its series.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from barloom.functions import to_agg_columns, to_column_map
from barloom.scaling.hot_keys import HotKeys, find_hot_keys, salt_expr
from barloom.scaling.joins import broadcast_if_small
from barloom.scaling.numbering import materialize_with_row_ids
from barloom.scaling.scratch import checkpoint

POSITION = "_position"
LENGTH = "_length"
IS_LAST = f"{POSITION} = {LENGTH}"

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"


@dataclass(frozen=True)
class CumulativeAggregate:
    """An associative aggregate and the SQL expression that merges its ``_earlier`` and ``_local`` partial results."""

    aggregate: Callable[[Column], Column]
    join: str


SUM = CumulativeAggregate(F.sum, "coalesce(_earlier, 0) + _local")
MAX = CumulativeAggregate(F.max, "greatest(_earlier, _local)")


@dataclass(frozen=True)
class Series:
    """Series that each fit in one task. Keys must be non-null, and ``order`` must be unique within a series."""

    rows: DataFrame
    keys: list[str]
    order: list[str]

    @staticmethod
    def bounded(df: DataFrame, keys: list[str], order: list[str]) -> Series:
        """Build a ``Series`` without skew handling. Call directly when length is bounded, such as one row per day."""
        series = Series(df, keys, order)
        position_expr = f"CAST(row_number() OVER {series.window()} AS BIGINT)"
        return series.derive(
            **{
                POSITION: position_expr,
                LENGTH: f"count(*) OVER {series._spec(_UNBOUNDED_FRAME)}",
            }
        )

    def window(self, size: int | None = None) -> str:
        """Return a SQL window of ``size`` rows ending at the current row, for ``rolling``. Omit ``size`` for ``lag``."""
        return self._spec(
            "" if size is None else f"ROWS BETWEEN {size - 1} PRECEDING AND CURRENT ROW"
        )

    def derive(self, **columns: str) -> Series:
        """Add columns from row-level SQL expressions."""
        return replace(self, rows=self.rows.withColumns(to_column_map(**columns)))

    def tail(self, count: int) -> Series:
        """Keep the last ``count`` rows of each series, preserving their original positions."""
        return replace(self, rows=self.rows.filter(f"{POSITION} > {LENGTH} - {count}"))

    def rolling(self, lookback: int, *steps: Mapping[str, str]) -> Series:
        """Add window columns by applying ``steps`` in order. Combined, they may look back at most ``lookback`` rows."""
        series = self
        for step in steps:
            series = series.derive(**step)
        return series

    def running(self, name: str, agg: CumulativeAggregate, value_expr: str) -> Series:
        """Add the cumulative aggregate of ``value_expr`` up to and including each row."""
        return replace(
            self,
            rows=self.rows.withColumn(
                name, agg.aggregate(expr(value_expr)).over(self._so_far())
            ),
        )

    def compounded(self, name: str, factor: str, peak: str = "_peak") -> Series:
        """Add the cumulative product of a non-negative factor, and its running maximum in the column ``peak``.

        Falls back to a sum of logarithms, because a direct product cannot recover from overflow or underflow.
        """
        product = F.product(expr(factor))
        log_sum = F.sum(expr(_log_expr(factor)))
        cumulative_df = self.rows.withColumns(
            {
                "_product": product.over(self._so_far()),
                "_log": log_sum.over(self._so_far()),
            }
        )
        with_product = replace(self, rows=cumulative_df).derive(
            **{name: "IF(abs(ln(_product) - _log) < 1e-10, _product, exp(_log))"}
        )
        return replace(self, rows=with_product.rows.drop("_product", "_log")).running(
            peak, MAX, name
        )

    def with_totals(self, **calls: str) -> Series:
        """Add series-level aggregates to every row. Each expression must be a single aggregate call."""
        return self.derive(
            **{
                name: f"{agg_expr} OVER {self._spec(_UNBOUNDED_FRAME)}"
                for name, agg_expr in calls.items()
            }
        )

    def with_quantile(
        self, name: str, value_expr: str, probability: float, **calls: str
    ) -> Series:
        """Add the exact, linearly interpolated quantile of a non-null expression, plus any aggregates in ``calls``."""
        return self.with_totals(
            **calls, **{name: f"percentile({value_expr}, {probability}D)"}
        )

    def _partition(self) -> list[str]:
        return self.keys

    def _so_far(self) -> WindowSpec:
        return (
            Window.partitionBy(*self._partition())
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    def _spec(self, frame: str) -> str:
        return f"(PARTITION BY {', '.join(self._partition())} ORDER BY {', '.join(self.order)} {frame})"


@dataclass(frozen=True)
class SplitSeries(Series):
    """Oversized series, split into blocks of consecutive rows."""

    hot: HotKeys

    @staticmethod
    def cut(
        df: DataFrame, keys: list[str], order: list[str], hot_keys: HotKeys
    ) -> SplitSeries:
        """Number the rows and split them into blocks. ``df`` must contain exactly the rows of the hot keys.

        A sort reads its input twice, and rereading shuffle output is cheaper than filtering the source again.
        The salted partition ID also acts as a tiebreaker, so even exact duplicates can be spread across tasks.
        """
        salted_df = df.repartition(
            hot_keys.tasks, expr(salt_expr(df, order))
        ).withColumn("_dealt", spark_partition_id())
        series = SplitSeries(
            _with_position_and_length(
                salted_df, keys, [*order, "_dealt"], hot_keys
            ).drop("_dealt"),
            keys,
            [POSITION],
            hot_keys,
        )
        return series.derive(_block=series._block_of(POSITION))

    def rolling(self, lookback: int, *steps: Mapping[str, str]) -> Series:
        target_blocks_expr = f"explode(sequence(_block, {self._block_of(f'least({POSITION} + {lookback}, {LENGTH})')}))"
        with_overlap = self.derive(_reader=target_blocks_expr).derive(_block="_reader")
        windowed_df = Series.rolling(with_overlap, lookback, *steps).rows
        return replace(
            self,
            rows=windowed_df.filter(f"_block = {self._block_of(POSITION)}").drop(
                "_reader"
            ),
        )

    def running(self, name: str, agg: CumulativeAggregate, value_expr: str) -> Series:
        block_totals_df = self.rows.groupBy(*self._partition()).agg(
            agg.aggregate(expr(value_expr)).alias("_earlier")
        )
        preceding_totals_df = block_totals_df.withColumn(
            "_earlier", agg.aggregate(col("_earlier")).over(self._blocks_before())
        )
        joined_df = (
            super()
            .running("_local", agg, value_expr)
            .rows.join(preceding_totals_df, self._partition(), "left")
        )
        return replace(
            self,
            rows=joined_df.withColumn(name, expr(agg.join)).drop("_earlier", "_local"),
        )

    def compounded(self, name: str, factor: str, peak: str = "_peak") -> Series:
        """Add the cumulative product and its peak from one summary per block, using log space to avoid overflow."""
        within_block = self.derive(
            _log=f"sum({_log_expr(factor)}) OVER {self._spec(_CUMULATIVE_FRAME)}"
        )
        within_block = within_block.derive(
            _top=f"max(_log) OVER {self._spec(_CUMULATIVE_FRAME)}"
        )
        preceding_totals_df = (
            within_block.rows.groupBy(*self._partition())
            .agg(*to_agg_columns(_log=f"max_by(_log, {POSITION})", _top="max(_log)"))
            .withColumn("_earlier_log", F.sum("_log").over(self._blocks_before()))
            .withColumn(
                "_earlier_top",
                expr("max(coalesce(_earlier_log, 0) + _top)").over(
                    self._blocks_before()
                ),
            )
            .drop("_log", "_top")
        )
        joined = replace(
            self,
            rows=within_block.rows.join(preceding_totals_df, self._partition(), "left"),
        ).derive(
            **{
                name: "exp(coalesce(_earlier_log + _log, _earlier_log, _log))",
                peak: "exp(greatest(_earlier_top, coalesce(_earlier_log, 0) + _top))",
            }
        )
        return replace(
            self, rows=joined.rows.drop("_log", "_top", "_earlier_log", "_earlier_top")
        )

    def with_totals(self, **calls: str) -> Series:
        return replace(
            self,
            rows=self.rows.join(
                self._totals_per_block(calls), self._partition(), "left"
            ),
        )

    def with_quantile(
        self, name: str, value_expr: str, probability: float, **calls: str
    ) -> Series:
        """Add the exact quantile after clamping values to approximate bounds around it, which leaves it unchanged.

        Spark's exact percentile keeps one count per distinct value, and clamping leaves few enough for one task.
        """
        accuracy = 10 * self.hot.tasks
        # The margin covers the approximation error and, in a series longer than ``accuracy``, the next value too.
        bounds_expr = f"array({max(probability - 4 / accuracy, 0.0)}D, {min(probability + 4 / accuracy, 1.0)}D)"
        with_bounds = self.with_totals(
            _ends=f"percentile_approx({value_expr}, {bounds_expr}, {accuracy})"
        )
        clamped_expr = f"IF({LENGTH} > {accuracy}, greatest(_ends[0], least(_ends[1], {value_expr})), {value_expr})"
        totals_df = with_bounds._totals_per_block(
            {**calls, name: f"percentile({clamped_expr}, {probability}D)"}
        )
        return replace(self, rows=self.rows.join(totals_df, self._partition(), "left"))

    def _totals_per_block(self, calls: Mapping[str, str]) -> DataFrame:
        """Return series-level aggregates, replicated per block to avoid skew when they are joined back."""
        totals_df = self.rows.groupBy(*self.keys).agg(
            *to_agg_columns(**calls, _last_block="max(_block)")
        )
        return totals_df.selectExpr(
            *self.keys, *calls, "explode(sequence(0L, _last_block)) AS _block"
        )

    def _blocks_before(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def _partition(self) -> list[str]:
        return [*self.keys, "_block"]

    def _block_of(self, position_expr: str) -> str:
        return f"(({position_expr} - 1) DIV {self.hot.piece_rows})"


def apply_per_series(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    transform: Callable[[Series], DataFrame],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Apply ``transform`` to every series in ``df``, splitting those that are too long for one task.

    ``hot_keys`` only affects the execution strategy, never the result. If ``df`` is expensive to compute, the hot
    keys may come from a cheaper table, such as the unvalidated source, and may cover only some of the keys.
    """
    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return transform(Series.bounded(df, keys, order))
    regular_df, skewed_df = hot_keys.separate(df)
    skewed_result_df = transform(
        SplitSeries.cut(skewed_df, keys, order, hot_keys)
    ).drop("_block")
    return transform(Series.bounded(regular_df, keys, order)).unionByName(
        skewed_result_df
    )


def _with_position_and_length(
    df: DataFrame, keys: list[str], order: list[str], hot_keys: HotKeys
) -> DataFrame:
    """Add row position and series length using one distributed sort.

    Rows are numbered within each range partition, then shifted by an offset per series and partition.
    """
    sorted_df = df.repartitionByRange(
        hot_keys.tasks, *keys, *order
    ).sortWithinPartitions(*keys, *order)
    numbered_df = materialize_with_row_ids(sorted_df)
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    partition_stats_df = numbered_df.groupBy(*keys, "_part").agg(
        *to_agg_columns(lowest="min(_serial)", size="count(*)")
    )
    offsets_df = partition_stats_df.selectExpr(
        *keys,
        "_part",
        f"sum(size) OVER ({partition_clause} ORDER BY _part) - size - lowest + 1 AS _shift",
        f"sum(size) OVER ({partition_clause}) AS {LENGTH}",
    )
    joined_df = numbered_df.join(
        broadcast_if_small(checkpoint(offsets_df)), [*keys, "_part"]
    )
    return joined_df.selectExpr(*df.columns, f"_serial + _shift AS {POSITION}", LENGTH)


def _log_expr(factor: str) -> str:
    return f"IF({factor} = 0, double('-Infinity'), ln({factor}))"
