"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barloom.errors import NoSharedFolderError
from barloom.scaling.concurrency import run_concurrently


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may leave it unset.

    Such a session uses a folder in its ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise NoSharedFolderError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that all consumers see the same rows without recomputing them."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(checkpoint, df) for df in dfs)
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize rows as Parquet. Unlike ``checkpoint``, this gives column pruning and accurate size statistics."""
    staging_dir = new_scratch_path(rows.sparkSession, "staged")
    rows.write.parquet(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


def to_local_relation(rows: DataFrame) -> DataFrame:
    """Collect rows into a local relation. Use only for small, bounded results, such as one row per date.

    The result can be filtered, counted and collected without running a Spark job.
    """
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)
