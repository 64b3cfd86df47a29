"""Build a globally sorted index of WARC captures using an external merge sort.

Each archive is read once to produce runs of captures sorted by URL key and timestamp. Spark range-partitions the
runs into partitions of roughly equal size, and each partition merges its slices of the runs with a loser tree
(Knuth, "The Art of Computer Programming", 5.4.1). The sort key ends with the archive and offset, so even the
captures of a single URL can span many partitions. An existing index is itself a sorted run, so a new crawl can be
merged incrementally without rereading the old archives.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import islice, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, expr, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.llm.warc import Record, read_records, encode_target_uri
from barloom.scaling.joins import lookup_join
from barloom.scaling.scratch import stage

SORT_KEY = ["url_key", "timestamp", "archive", "offset"]

_CAPTURE_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "timestamp": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "other_digest": pa.string(),
        "serial": pa.int64(),
    }
)

_URL_PATTERN = re.compile(
    r"https?://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)\.?(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)

Item = TypeVar("Item")


def url_key(url: str) -> str:
    """Canonicalize a URL to a SURT-style sort key, such as ``org,example)/a?x=1``.

    Lowercase the URL, sort its query parameters, and drop the scheme, user info, www prefix, default port and
    fragment. Non-HTTP(S) URIs are only encoded and lowercased.
    """
    url = encode_target_uri(url).lower()
    if not (match := _URL_PATTERN.fullmatch(url)):
        return url
    host, port, path, query = match.groups("")
    authority = ",".join(reversed(host.split("."))) + (
        "" if port in ("", "80", "443") else f":{port}"
    )
    return f"{authority}){path or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def index_captures(
    archives_df: DataFrame,
    existing_df: DataFrame | None = None,
    run_rows: int = 50_000,
    range_rows: int = 100_000,
) -> DataFrame:
    """Index response and revisit records from the files in the ``archive`` column, skipping null and duplicate paths.

    The result is stored sorted by ``SORT_KEY``; ``serial`` increases monotonically but is not consecutive. A
    response's size and SHA-256 are computed from its payload, and a mismatch with its declared SHA-256 fails the
    job. A digest declared in another format, such as SHA-1, is stored in ``other_digest``. Revisits use the
    declared size and digest of the payload they reference.

    If ``existing_df`` is given, that index is merged in without rereading its archives. ``run_rows`` and
    ``range_rows`` bound memory per task and do not affect the sort order.
    """
    spark = archives_df.sparkSession
    paths_df = archives_df.select("archive").dropna().distinct()
    paths_df = stage(
        paths_df
        if existing_df is None
        else paths_df.join(existing_df.select("archive").distinct(), "archive", "anti")
    )
    sorted_df = paths_df.repartitionByRange(
        max(1, min(paths_df.count(), 100_000)), "archive"
    ).sortWithinPartitions("archive")
    schema = from_arrow_schema(_CAPTURE_SCHEMA)
    runs_df = stage(
        sorted_df.mapInArrow(partial(_build_sorted_runs, run_rows=run_rows), schema)
    )
    runs_df = runs_df.withColumn("run", expr(f"serial DIV {int(run_rows)}"))
    if existing_df is not None:
        runs_df = runs_df.union(
            existing_df.select(*_CAPTURE_SCHEMA.names, lit(-1).alias("run"))
        )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, -(-runs_df.count() // range_rows)
    )
    # Shuffles do not preserve row order, so re-sort each run's slice by serial number.
    slices_df = runs_df.repartitionByRange(
        num_partitions, *SORT_KEY
    ).sortWithinPartitions("run", "serial")
    return stage(slices_df.mapInArrow(_merge_range, schema))


def get_capture_history(index_df: DataFrame, url: str) -> DataFrame:
    """Return all captures of a URL and its variants, oldest first. The sorted index enables Parquet data skipping."""
    return index_df.where(col("url_key") == url_key(url)).orderBy("serial")


def fetch_payloads(captures_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return ``serial`` and ``payload`` for the index rows in ``captures_df``.

    A revisit resolves to a response with a matching ``payload_digest`` or ``other_digest``. Its payload is null
    if the index has no match.
    """
    digests = explode(array_compact(array("payload_digest", "other_digest"))).alias(
        "payload_digest"
    )
    responses_df = index_df.where("record_type = 'response'").select(
        digests, struct("archive", "offset").alias("place")
    )
    locations_df = stage(
        responses_df.groupBy("payload_digest").agg(F.min("place").alias("place"))
    )
    resolved_df = lookup_join(
        captures_df.select("serial", "payload_digest"), locations_df, ["payload_digest"]
    )

    def read_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            payload = row["place"] and next(read_records(**row["place"])).payload
            yield pa.record_batch(
                {"serial": [row["serial"]], "payload": pa.array([payload], pa.binary())}
            )

    return resolved_df.mapInArrow(read_payloads, "serial long, payload binary")


def merge_sorted(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge k sorted runs using a loser tree, with about log2(k) comparisons per item. Ties go to the earlier run.

    Each internal node stores the loser of its comparison. When the winning run advances, its next item only
    needs to be compared with the losers on the path from its leaf to the root.
    """
    iterators = [iter(run) for run in runs]
    sentinel = object()
    heads = [next(iterator, sentinel) for iterator in iterators]

    def precedes(i: int, j: int) -> bool:
        if heads[i] is sentinel or heads[j] is sentinel:
            return heads[j] is sentinel
        return not heads[j] < heads[i] if i < j else heads[i] < heads[j]

    num_runs = len(iterators)
    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not sentinel:
        yield heads[winner]
        heads[winner] = next(iterators[winner], sentinel)
        node = num_runs + winner
        while node := node // 2:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], run_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield sorted runs of captures. Serials are consecutive within a run, and ``serial // run_rows`` is the run ID."""
    captures = (
        _build_capture_row(archive, record)
        for batch in batches
        for archive in batch["archive"].to_pylist()
        for record in read_records(archive)
        if record.fields.get("warc-type") in ("response", "revisit")
    )
    next_serial = (TaskContext.get().partitionId() << 24) * run_rows
    while run := sorted(islice(captures, run_rows)):
        yield pa.record_batch(
            [*map(list, zip(*run)), np.arange(next_serial, next_serial + len(run))],
            _CAPTURE_SCHEMA,
        )
        next_serial += run_rows


def _build_capture_row(archive: str, record: Record) -> tuple:
    """Convert a WARC record to a ``_CAPTURE_SCHEMA`` row, excluding ``serial``."""
    fields = record.fields
    url = fields.get("warc-target-uri", "").strip("<>")
    digest_header = fields.get("warc-payload-digest", "")
    declared_digest = digest_header.removeprefix("sha256:")
    if fields["warc-type"] == "response":
        size = len(record.payload)
        digest = hashlib.sha256(record.payload).hexdigest()
        if (
            re.fullmatch("sha256:[0-9a-f]{64}", digest_header)
            and digest_header != f"sha256:{digest}"
        ):
            raise ValueError(
                f"{archive} is damaged at byte {record.offset}: the payload contradicts its digest"
            )
    else:
        size = _parse_int(record.http.get("content-length"))
        digest = declared_digest
    other_digest = None if declared_digest in ("", digest) else declared_digest
    timestamp = re.sub(r"\D", "", fields.get("warc-date", ""))[:14]
    location = (archive, record.offset, record.length)
    page_ids = (
        _parse_int(fields.get("warc-page-id")),
        _parse_int(fields.get("warc-refers-to-page-id")),
    )
    return (
        url_key(url),
        timestamp,
        *location,
        url,
        fields["warc-type"],
        size,
        digest,
        *page_ids,
        other_digest,
    )


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and re.fullmatch(r"-?[0-9]+", value) else None


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (input_batches := list(batches)):
        return
    captures = pa.Table.from_batches(input_batches).combine_chunks()
    run_boundaries = [
        0,
        *(np.flatnonzero(np.diff(captures["run"].to_numpy())) + 1),
        len(captures),
    ]

    def iter_sort_keys(start: int, end: int) -> Iterator[tuple]:
        for offset in range(start, end, 256):
            keys = captures.slice(offset, min(256, end - offset)).select(SORT_KEY)
            yield from zip(*keys.to_pydict().values(), range(offset, end))

    merged = merge_sorted(
        [iter_sort_keys(start, end) for start, end in pairwise(run_boundaries)]
    )
    next_serial = TaskContext.get().partitionId() << 33
    while indices := [key[-1] for key in islice(merged, 8192)]:
        serials = pa.array(np.arange(next_serial, next_serial + len(indices)))
        yield from captures.take(indices).drop_columns(["serial", "run"]).append_column(
            "serial", serials
        ).to_batches()
        next_serial += len(indices)
