"""Output tables with atomic, manifest-based commits.

Plain Parquet has no transactions, and an overwrite deletes the old data before the new data exists. Each write
therefore goes to a new directory, such as ``commit=00000007-append-<id>``, which becomes visible once the manifest
of that version lists it. Manifests list only active directories, so history does not slow a table down. Failed
writes are never read, and nothing is deleted or modified in place. If two writers conflict, the later commit fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from barloom.errors import ConcurrentWriteError, MissingTableError
from barloom.scaling.concurrency import run_concurrently
from barloom.sources.files import (
    try_create_file_atomically,
    escape_glob,
    find_paths,
    find_last_file_number,
    read_file,
    get_folder_size,
)

# ``compact`` rewrites partitions that span more commits than this.
MAX_COMMITS_PER_PARTITION = 24


@dataclass(frozen=True)
class _Manifest:
    """A table snapshot: each partition's commits, oldest first, and the latest idempotency key with its commit."""

    number: int = 0
    pieces: dict[str, list[str]] = field(default_factory=dict)
    labelled: dict[str, str] = field(default_factory=dict)
    schema: str = ""
    key: Sequence[str] = ()


@dataclass
class Table:
    """A table stored as a directory of commits. Writes are conformed to ``schema``, with missing columns set to null.

    With a ``key``, appended rows supersede all earlier rows with that key (merge-on-read), so the cost of an upsert
    scales with the changes rather than the table size. The key must determine the ``partition_by`` column.
    ``sort_by`` sorts each file to enable data skipping for filters on those columns.

    A write raises ``ConcurrentWriteError`` if another writer has changed the table since this object read it.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None
    key: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    _seen: _Manifest | None = field(default=None, init=False, repr=False, compare=False)

    def exists(self) -> bool:
        """Return whether the table has at least one successful commit."""
        return self._current().number > 0

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits.

        ``key_filter`` filters the rows by key before superseded rows are dropped.
        """
        manifest = self._current()
        base_dirs = [
            f"{commits[0]}/{partition}"
            for partition, commits in manifest.pieces.items()
        ]
        delta_dirs = [
            f"{commit}/{partition}"
            for partition, commits in manifest.pieces.items()
            for commit in commits[1:]
        ]
        if not (manifest.key and delta_dirs):
            return key_filter(self._scan(base_dirs + delta_dirs)).selectExpr(
                *self._fields.names
            )
        # The base commits hold most rows. They are only anti-joined, which needs no shuffle while the deltas are small.
        base_df, delta_df = (
            key_filter(self._scan(dirs)).withColumn("_key", struct(*manifest.key))
            for dirs in (base_dirs, delta_dirs)
        )
        unchanged_df = base_df.join(
            delta_df.select("_key").distinct(), "_key", "left_anti"
        )
        return unchanged_df.unionByName(
            _drop_superseded_rows(delta_df, manifest.key)
        ).selectExpr(*self._fields.names)

    def append(self, rows: DataFrame, once_as: str | None = None) -> DataFrame:
        """Append rows and return them as stored. ``once_as`` is an idempotency key: repeating the latest is a no-op."""
        manifest = self._current()
        if not (commit := manifest.labelled.get(once_as)):
            commit, partitions = self._write(rows, "append")
            commits_by_partition = manifest.pieces | {
                partition: [*manifest.pieces.get(partition, []), commit]
                for partition in partitions
            }
            self._commit(
                commits_by_partition,
                {once_as: commit} if once_as else manifest.labelled,
            )
        return self._scan([commit]).selectExpr(*self._fields.names)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        return self._switch_to(*self._write(rows, "replace"))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        manifest = self._current()
        commit, partitions = self._write(rows, "rewrite")
        self._commit(
            manifest.pieces | {partition: [commit] for partition in partitions},
            manifest.labelled,
        )

    def compact(self, max_pieces: int = MAX_COMMITS_PER_PARTITION) -> None:
        """Compact small files in partitions with more than ``max_pieces`` commits, without changing the data.

        Older commits are skipped as long as each is larger than all later ones combined, so frequent small
        writes do not repeatedly rewrite a large table.
        """
        manifest = self._current()
        retained_commits = {}
        dirs_to_compact = []
        for partition, commits in manifest.pieces.items():
            if len(commits) > max_pieces:
                sizes = [
                    get_folder_size(self.spark, f"{self.path}/{commit}/{partition}")
                    for commit in commits
                ]
                start_index = next(
                    (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                    0,
                )
                retained_commits[partition] = commits[:start_index]
                dirs_to_compact += [
                    f"{commit}/{partition}" for commit in commits[start_index:]
                ]
        if dirs_to_compact:
            compacted_df = _drop_superseded_rows(
                self._scan(dirs_to_compact), manifest.key
            )
            commit, _ = self._write(
                compacted_df.hint("rebalance", *filter(None, [self.partition_by])),
                "merge",
            )
            self._commit(
                manifest.pieces
                | {
                    partition: [*retained, commit]
                    for partition, retained in retained_commits.items()
                },
                manifest.labelled,
            )

    def unused_folders(self) -> list[str]:
        """List failed and fully superseded commit directories. A retention job may delete them while no job is running."""
        manifest = self._current()
        active_commits = {
            commit
            for commits in (*manifest.pieces.values(), manifest.labelled.values())
            for commit in commits
        }
        return [
            f"{self.path}/{name}"
            for name in find_paths(self.spark, self.path, "commit=*")
            if name not in active_commits
        ]

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _current(self) -> _Manifest:
        manifest = _read_latest_manifest(self.spark, self.path)
        self._seen = self._seen or manifest
        return manifest

    def _scan(self, dirs: list[str]) -> DataFrame:
        if not dirs:
            null_exprs = [
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                for column in self._fields
            ]
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        reader = self.spark.read.schema(f"{self.schema}, commit string").option(
            "basePath", self.path
        )
        return reader.parquet(
            *(escape_glob(f"{self.path}/{directory}") for directory in dirs)
        )

    def _write(self, rows: DataFrame, kind: str) -> tuple[str, list[str]]:
        """Write a commit directory and return its name and partitions (``[""]`` for an unpartitioned table)."""
        commit = f"commit={(self._seen or self._current()).number + 1:08d}-{kind}-{uuid.uuid4().hex[:8]}"
        rows = rows.to(self._fields)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.sort_by)
        rows.write.parquet(f"{self.path}/{commit}", partitionBy=self.partition_by)
        if not self.partition_by:
            return commit, [""]
        return commit, find_paths(
            self.spark, f"{self.path}/{commit}", f"{self.partition_by}=*"
        )

    def _switch_to(self, commit: str, partitions: list[str]) -> DataFrame:
        self._commit(
            {partition: [commit] for partition in partitions}, self._seen.labelled
        )
        return self._scan([commit]).selectExpr(*self._fields.names)

    def _commit(self, pieces: dict[str, list[str]], labelled: dict[str, str]) -> None:
        base_manifest, self._seen = self._seen, None
        new_manifest = replace(
            base_manifest,
            number=base_manifest.number + 1,
            pieces=pieces,
            labelled=labelled,
            schema=self.schema,
        )
        manifest_json = json.dumps(
            asdict(replace(new_manifest, key=self.key or base_manifest.key))
        )
        if not try_create_file_atomically(
            self.spark, f"{self.path}/_manifests/{new_manifest.number}", manifest_json
        ):
            raise ConcurrentWriteError(
                f"another job has changed {self.path} meanwhile; run this one again"
            )


def replace_tables(*replacements: tuple[Table, DataFrame]) -> list[DataFrame]:
    """Overwrite several tables, committing in the given order only after all new data has been written."""
    pending_commits = run_concurrently(
        replacements[0][0].spark,
        *(partial(table._write, df, "replace") for table, df in replacements),
    )
    return [
        table._switch_to(*commit)
        for (table, _), commit in zip(replacements, pending_commits)
    ]


def publish(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` and return the rows read back from storage."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in rows.dtypes)
    return Table(rows.sparkSession, path, schema, partition_by).replace(rows)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of the table at ``path``, using the schema in its manifest."""
    manifest = _read_latest_manifest(spark, path)
    if not manifest.number:
        raise MissingTableError(f"nothing has been published to {path}")
    return Table(spark, path, manifest.schema).read()


def _read_latest_manifest(spark: SparkSession, path: str) -> _Manifest:
    version = find_last_file_number(spark, f"{path}/_manifests")
    return (
        _Manifest(**json.loads(read_file(spark, f"{path}/_manifests/{version}")))
        if version
        else _Manifest()
    )


def _drop_superseded_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    if not key:
        return rows
    # A key may have any number of rows, so aggregate its latest commit and semi-join rather than rank in one task.
    versioned_df = rows.withColumn(
        "_version", struct(struct(*key).alias("key"), "commit")
    )
    latest_versions_df = (
        versioned_df.groupBy("_version.key")
        .agg(F.max("_version").alias("_version"))
        .select("_version")
    )
    return versioned_df.join(latest_versions_df, "_version", "left_semi").drop(
        "_version"
    )
