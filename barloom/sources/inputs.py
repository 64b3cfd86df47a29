"""Batch and streaming readers for the input tables in a data directory."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barloom.errors import MissingTableError
from barloom.session import configure_session
from barloom.sources.files import escape_glob, find_paths
from barloom.sources.schemas import SCHEMAS
from barloom.sources.tables import Table

FACT_PARTITION = "fact_month"

# Supported formats and their reader options, in order of preference. JSON must have one object per line.
# CSV must have a header with the declared columns in order. In both, malformed values are read as null.
# CSV cannot distinguish an empty string from null, and each CSV file is read by a single task.
FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {"timeZone": "UTC"},
    "csv": {
        "timeZone": "UTC",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.<format>`` with its declared schema.

    A table published by this library at ``<data_dir>/<name>`` takes precedence, so a load job's output
    directory can be the input of a report job. Pass a wider ``schema`` to include optional columns that may be
    missing from the files.
    """
    schema = schema or SCHEMAS[name]
    partition_col = FACT_PARTITION if name == "fact_stock_prices" else None
    published_table = Table(
        configure_session(spark), f"{data_dir}/{name}", schema, partition_col
    )
    if published_table.exists():
        return published_table.read().drop(FACT_PARTITION)
    file_format = _detect_format(spark, data_dir, name)
    path = escape_glob(f"{data_dir}/{name}.{file_format}")
    if file_format == "csv":
        return spark.read.load(path, "csv", SCHEMAS[name], **FORMATS["csv"]).to(
            StructType.fromDDL(schema)
        )
    return spark.read.load(path, file_format, schema, **FORMATS[file_format])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.<format>`` as a stream. Files are processed oldest first, regardless of age."""
    file_format = _detect_format(spark, data_dir, name)
    # By default Spark skips files more than a week older than the newest one, such as a restored backfill.
    reader = configure_session(spark).readStream.options(
        **FORMATS[file_format], maxFileAge="365000d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file if its path is a glob pattern, hence the braces.
    return reader.load(
        f"{escape_glob(str(data_dir))}/{{{name}.{file_format}}}",
        file_format,
        SCHEMAS[name],
    )


def read_files(
    spark: SparkSession, data_dir: str, name: str, file_uris: list[str]
) -> DataFrame:
    """Read a subset of a table's files, identified by their ``_metadata.file_path`` URIs."""
    file_format = _detect_format(spark, data_dir, name)
    paths = [unquote(uri) for uri in file_uris]
    table_suffix = f"/{name}.{file_format}"
    base_path_option = (
        {}
        if paths[0].endswith(table_suffix)
        else {"basePath": f"{data_dir}{table_suffix}"}
    )
    return spark.read.load(
        list(map(escape_glob, paths)),
        file_format,
        SCHEMAS[name],
        **FORMATS[file_format],
        **base_path_option,
    )


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if there are fewer partitions than cores. Use before expensive per-row work."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions, key)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def _detect_format(spark: SparkSession, data_dir: str, name: str) -> str:
    for file_format in FORMATS:
        if find_paths(spark, str(data_dir), f"{name}.{file_format}"):
            return file_format
    raise MissingTableError(
        f"{data_dir} holds no table {name} in any of the formats {', '.join(FORMATS)}"
    )
