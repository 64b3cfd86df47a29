"""Build Spark sessions with the required and recommended settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Applied to every session that reads through this library.
REQUIRED_SETTINGS = {
    # A duplicate key in a JSON object must not make the whole body fail to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # JVM case mapping produces the same tickers as ICU, whose tables take seconds to load.
    "spark.sql.icu.caseMappings.enabled": "false",
    # The JVM does not JIT-compile larger methods, so the widest projections would run ten times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Tuning only: these do not affect results, and the cluster configuration takes precedence.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Late data is always accepted, so streaming state never expires and must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    overrides = [
        *(settings or {}).items(),
        *([("spark.master", master)] if master else []),
    ]
    # SparkConf only picks up values from spark-submit and spark-defaults.conf once the JVM is attached.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    return configure_session(SparkSession.builder.config(conf=conf).getOrCreate())
