"""Detection of hot (skewed) keys, which have more rows than a single task should process."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from barloom.scaling.scratch import checkpoint

# Overrides the row count above which a key is split. Defaults to the rows per core, clamped to the limits below:
# under the lower limit splitting costs more than it saves, and over the upper limit tasks start to spill.
TASK_ROWS_SETTING = "spark.barloom.taskRows"
_TASK_ROWS_LIMITS = (50_000, 2_000_000)

# Maximum number of hot keys to broadcast. The rest are matched with a salted join.
MAX_BROADCAST_KEYS = 20_000
_INITIAL_PROBE_KEYS = 100

# A hot key's splits are hash partitioned, which only balances the load if there are many more splits than tasks.
_SPLITS_PER_TASK = 16

# A task buffers a copy of its rows for every sort and aggregation after the shuffle.
_SORTED_TASK_ROWS = 250_000


@dataclass(frozen=True)
class HotKeys:
    """The keys with more than ``task_rows`` rows in an input of ``all_rows`` rows. Together they need ``tasks`` tasks.

    ``table`` contains the key columns and row count columns, whose names end in ``_rows``. Keys with at most
    ``joined_up_to`` rows are too numerous to broadcast. The object is falsy if there are no hot keys.
    """

    all_rows: int = 0
    table: DataFrame | None = None
    task_rows: int = 0
    tasks: int = 0
    joined_up_to: int = 0

    def __bool__(self) -> bool:
        return self.table is not None

    @property
    def piece_rows(self) -> int:
        """The target number of rows in each split of a hot key."""
        return max(self.task_rows // _SPLITS_PER_TASK, 1)

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add ``_hot``, a struct of the row counts for each row's key. It is null for non-hot keys."""
        count_columns = [name for name in self.table.columns if name.endswith("_rows")]
        # Wrapping the join key in a struct makes the join null-safe, so null keys are handled like any other hot key.
        key_expr = f"struct({', '.join(name for name in self.table.columns if name not in count_columns)}) AS _key"
        lookup_df = self.table.selectExpr(
            key_expr, f"struct({', '.join(count_columns)}) AS _hot"
        )
        is_broadcast_key = col("_hot._rows") > self.joined_up_to
        marked_df = rows.selectExpr("*", key_expr).join(
            broadcast(lookup_df.filter(is_broadcast_key)), "_key", "left"
        )
        if not self.joined_up_to:
            return marked_df.drop("_key")
        num_salts = -(-self.joined_up_to // self.task_rows)
        salted_lookup_df = lookup_df.filter(~is_broadcast_key).selectExpr(
            "_key", "_hot AS _other", f"explode(sequence(0L, {num_salts - 1})) AS _salt"
        )
        # Rows matched by the broadcast join need no second match, so an unbounded salt spreads them over all tasks.
        salted_df = marked_df.selectExpr(
            "*",
            f"IF(_hot IS NULL, pmod({salt_expr(rows)}, {num_salts}), {salt_expr(rows)}) AS _salt",
        )
        joined_df = salted_df.join(salted_lookup_df, ["_key", "_salt"], "left")
        return joined_df.selectExpr(*rows.columns, "coalesce(_hot, _other) AS _hot")

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with non-hot keys and those with hot keys, in that order."""
        marked_df = self.mark(rows)
        return marked_df.filter("_hot IS NULL").drop("_hot"), marked_df.filter(
            "_hot IS NOT NULL"
        ).drop("_hot")


def salt_expr(rows: DataFrame, columns: list[str] | None = None) -> str:
    """Return a SQL expression for a salt that distributes the rows of one key across tasks.

    The hash includes the partition id, which spreads even exact duplicates. Unlike a random salt it does not depend
    on row order, so it is deterministic across task retries. By default only ``bigint`` columns are
    hashed: ids distinguish the rows, and the other columns can still be pruned from the scan.
    """
    columns = (
        [name for name, dtype in rows.dtypes if dtype == "bigint"]
        if columns is None
        else columns
    )
    return f"xxhash64({', '.join(['spark_partition_id()', *columns])})"


def repartition_for_window(
    rows: DataFrame, keys: list[str], max_rows: int
) -> DataFrame:
    """Repartition up to ``max_rows`` rows by the window ``keys``, so larger inputs get more tasks, not larger ones.

    Adaptive query execution (AQE) coalesces a window's partitions but never splits them. Small inputs are left to AQE.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = -(-max_rows // _SORTED_TASK_ROWS)
    if num_tasks <= min(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))):
        return rows
    return rows.repartition(-(-num_tasks // num_cores) * num_cores, *keys)


def count_rows_per_key(
    rows: DataFrame, keys: list[str], count_column: str = "_rows"
) -> DataFrame:
    """Count the rows per key. Partial aggregation before the shuffle makes this robust to skew."""
    return rows.groupBy(*keys).agg(expr(f"count(*) AS {count_column}"))


def find_hot_keys(rows: DataFrame, keys: list[str]) -> HotKeys:
    """Count the rows per key and return the hot keys."""
    return select_hot_keys(count_rows_per_key(rows, keys))


def select_hot_keys(key_counts: DataFrame) -> HotKeys:
    """Select the hot keys from a DataFrame with one row per key and its row count in ``_rows``."""
    spark = key_counts.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    override = spark.conf.get(TASK_ROWS_SETTING, None)
    min_task_rows, max_task_rows = (
        (int(override), int(override)) if override else _TASK_ROWS_LIMITS
    )
    # A single pass collects the total and the largest keys, which nearly always include every hot key.
    top_keys = (
        key_counts.filter(f"_rows > {min_task_rows}")
        .orderBy(desc("_rows"))
        .limit(_INITIAL_PROBE_KEYS)
    )
    probe_df = top_keys.unionByName(
        key_counts.selectExpr("sum(_rows) AS _total"), allowMissingColumns=True
    )
    probe_rows = probe_df.collect()
    total_rows = int(sum(row["_total"] or 0 for row in probe_rows))
    task_rows = min(max(total_rows // num_cores, min_task_rows), max_task_rows)
    hot_counts = [row["_rows"] for row in probe_rows if (row["_rows"] or 0) > task_rows]
    if not hot_counts:
        return HotKeys(total_rows)
    if len(hot_counts) < _INITIAL_PROBE_KEYS:
        # Checkpointing the same DataFrame reuses its shuffle output, so the counts are not recomputed.
        table = checkpoint(probe_df).filter(f"_rows > {task_rows}").drop("_total")
        num_keys = len(hot_counts)
        hot_rows = int(sum(hot_counts))
    else:
        table = checkpoint(key_counts.filter(f"_rows > {task_rows}"))
        num_keys, hot_rows = map(
            int, table.selectExpr("count(*)", "sum(_rows)").first()
        )
    # Hot keys run in separate stages, so split their rows finely enough to keep every core busy.
    task_rows = max(min(task_rows, hot_rows // num_cores + 1), min_task_rows)
    joined_up_to = (
        hot_rows // MAX_BROADCAST_KEYS if num_keys > MAX_BROADCAST_KEYS else 0
    )
    return HotKeys(
        total_rows, table, task_rows, -(-hot_rows // task_rows), joined_up_to
    )
