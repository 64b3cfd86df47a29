"""Write web pages to WARC 1.1 archives and read them back.

Each record is a separate gzip member, so it can be fetched by its offset. Executors stream the files through
PyArrow's file systems, so the folder must be one that PyArrow can reach from all of them: shared storage, HDFS or
an object store.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    replace,
    sha2,
    struct,
    timestamp_add,
    unix_seconds,
)

from barloom.llm.texts import sanitize_text
from barloom.scaling.joins import lookup_join
from barloom.scaling.scratch import stage
from barloom.sources.files import escape_glob, qualify_path

_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_URL_SAFE = "!#$%&'()*+,/:;=?@[]~"

# The standard WARC profile for a capture whose payload is stored in another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """A WARC record: compressed offset and length, WARC fields and HTTP headers by lower-case name, and payload."""

    offset: int
    length: int
    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a record for each of ``pages`` (page_id, url, html) to a new folder. Returns (archive, records, bytes).

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id gets a response record and the
    others get revisit records. Only digests are compared, and pages are shuffled only if there are too many
    duplicates to broadcast. The returned manifest is stored in ``<folder>/manifest`` once all archives are
    complete. Task retries are idempotent: they overwrite their own archives with the same bytes.

    A null html is treated as empty, a null or empty url becomes ``about:blank``, and a missing or null
    ``captured_at`` defaults to the Unix epoch. Duplicate rows each get a record of the same type, and a page
    without an id is always a response. Other columns are ignored.
    """
    epoch_seconds = (
        lit(0) if captured_at is None else coalesce(unix_seconds(captured_at), lit(0))
    )
    utc = timestamp_add(
        "SECOND",
        epoch_seconds.cast("long"),
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
    date = concat(replace(utc.cast("string"), lit(" "), lit("T")), lit("Z"))
    captures = pages.select(
        col("page_id").cast("long").alias("page_id"),
        sanitize_text("url").alias("url"),
        date.alias("date"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    dedup_candidates = captures.filter(
        col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    )
    first_capture = F.min(struct("page_id", "url", "date")).alias("original")
    originals = dedup_candidates.groupBy("digest").agg(
        first_capture, F.max("page_id").alias("last_id")
    )
    duplicate_digests = stage(
        originals.filter("original.page_id < last_id").drop("last_id")
    )
    with_originals = lookup_join(captures, duplicate_digests, ["digest"]).withColumn(
        "original", expr("IF(page_id > original.page_id, original, NULL)")
    )
    folder = qualify_path(pages.sparkSession, folder)
    write = partial(_write_partition, folder=folder, archive_bytes=archive_bytes)
    manifest = with_originals.sortWithinPartitions(
        "page_id", "url", "date", "digest"
    ).mapInArrow(write, "archive string, records long, bytes long")
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(manifest.schema).parquet(
        escape_glob(f"{folder}/manifest")
    )


def read_records(archive: str, offset: int = 0) -> Iterator[Record]:
    """Stream an archive's records one at a time, starting at ``offset``. A corrupt record raises ``ValueError``."""
    file_system, path = _resolve_filesystem(archive)
    with file_system.open_input_file(path) as stream:
        stream.seek(offset)
        try:
            for length, content in _iter_gzip_members(stream):
                yield Record(offset, length, *_parse_record(content))
                offset += length
        except (zlib.error, ValueError) as error:
            raise ValueError(
                f"{archive} is damaged at byte {offset}: {error}"
            ) from error


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder)
    task = TaskContext.get()
    records = (
        _build_page_record(**page) for batch in batches for page in batch.to_pylist()
    )
    for archive_index, first_record in zip(count(), records):
        filename = f"part-{task.partitionId():05d}-{archive_index:03d}.warc.gz"
        temp_path = f"{path}/.{filename}.{task.taskAttemptId()}.open"
        file_system.create_dir(path)
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            num_bytes, num_records = (
                stream.write(_build_warcinfo_record(filename) + first_record),
                1,
            )
            while num_bytes < archive_bytes and (record := next(records, None)):
                num_bytes, num_records = (
                    num_bytes + stream.write(record),
                    num_records + 1,
                )
        file_system.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch(
            {
                "archive": [f"{folder}/{filename}"],
                "records": [num_records],
                "bytes": [num_bytes],
            }
        )


def _build_warcinfo_record(filename: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: barloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    page_id: int | None,
    url: str,
    date: str,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], original["date"], digest
            ),
            "WARC-Refers-To-Target-URI": encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    return _serialize_record(
        fields, http_header + _BLANK_LINE + (b"" if original else payload)
    )


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return (
        compressor.compress(header + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def encode_target_uri(url: str) -> str:
    """Percent-encode spaces, line breaks and other characters in the url that are not allowed in a header."""
    return quote(url, _URL_SAFE) or "about:blank"


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the compressed length and decompressed content of each gzip member."""
    buffer = b""
    while buffer := buffer or stream.read(1 << 16):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = 0
        chunks = []
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(1 << 16)):
                raise ValueError("the file ends inside a record")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield length, b"".join(chunks)


def _parse_record(content: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    fields, body = _split_headers(content)
    size = int(fields.get("content-length", -1))
    if not content.startswith(b"WARC/") or len(body) != size + len(_BLANK_LINE):
        raise ValueError("a gzip member is not exactly one record")
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, *(_split_headers(body[:size]) if is_http else ({}, body[:size]))


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body
