"""Harmonic bin packing of tokenized documents into training sequences.

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` belongs to size class k, and a sequence of
that class holds exactly k pieces (Lee and Lee, "A Simple On-Line Bin-Packing Algorithm", 1985). Each task needs
only one open sequence per class and no shared state, so tokenizing and packing run in one pass without a shuffle.

Plain harmonic packing would waste over a fifth of the capacity. To reduce padding, a document that underfills its
slot is split so that the first piece exactly fills a slot of the next class, and the remainder is reclassified.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.llm.texts import slice_by_bytes, sanitize_text
from barloom.llm.tokens import TextEncoder

_PIECE_FIELDS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "offset",
    "row_id",
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "size_class": pa.int32(),
        "input_ids": pa.list_(pa.int32()),
        "pieces": pa.list_(pa.struct({name: pa.int64() for name in _PIECE_FIELDS})),
    }
)


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing.

    A document is split until the unused space in its last slot is at most ``max_waste`` times its token count.
    With ``max_waste=1``, only documents longer than ``capacity`` are split. ``end_id`` is appended to every document.
    """

    capacity: int = 2048
    end_id: int = 1
    pad_id: int = 0
    max_waste: float = 0.01

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.max_waste < 0:
            raise ValueError(
                "capacity must be positive and max_waste must not be negative"
            )


class Piece(NamedTuple):
    """A contiguous span of token ids from one input row."""

    doc_id: int | None
    row_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame, tokenizer_json: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize and pack ``docs`` (doc_id, text) using a JSON tokenizer definition. Returns one row per sequence.

    ``input_ids`` is padded to the capacity unless its length is already a power of two. ``pieces`` maps the tokens
    back to their documents. ``size_class`` is null for the few sequences built from a partition's leftover pieces.

    No input row is truncated, and ``row_id`` distinguishes rows with duplicate or null ids. Null or empty text
    produces only the end token. Other columns are ignored. Each partition is sorted first so that task retries
    produce the same sequences.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 33
        pieces = _tokenize_into_pieces(batches, tokenizer_json, base_id, settings)
        sequences = enumerate(fill_sequences(pieces, settings.capacity), base_id)
        while rows := [
            _build_sequence_row(seq_id, *sequence, settings)
            for seq_id, sequence in islice(sequences, 256)
        ]:
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)

    cleaned = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text("text").alias("text")
    )
    return cleaned.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def list_pieces(sequences: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return one row per piece, with its document and sequence offsets and the CRC-32 of its little-endian ids."""
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
    ]
    token_exprs = (
        ["slice(input_ids, int(`offset`) + 1, int(length)) AS ids"] if with_ids else []
    )
    return sequences.select("sequence_id", "input_ids", inline("pieces")).select(
        *columns, *map(expr, token_exprs)
    )


def piece_lengths(num_tokens: int, settings: PackingSettings) -> Iterator[int]:
    """Yield the lengths of the pieces a document is split into. All but the last fill their slot exactly."""
    capacity = settings.capacity
    remaining = num_tokens
    while remaining:
        size_class = capacity // remaining
        within_max_waste = (
            size_class
            and capacity // size_class - remaining <= settings.max_waste * num_tokens
        )
        length = remaining if within_max_waste else capacity // (size_class + 1)
        yield length
        remaining -= length


def fill_sequences(
    pieces: Iterable[Piece], capacity: int
) -> Iterator[tuple[int | None, list[Piece]]]:
    """Yield a sequence of class k once it has k pieces, then pack the leftovers with first-fit decreasing."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        size_class = capacity // len(piece.ids)
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield size_class, open_bins.pop(size_class)
    leftovers = sorted(
        (piece for group in open_bins.values() for piece in group),
        key=lambda piece: -len(piece.ids),
    )
    while leftovers:
        remaining_capacity = capacity
        packed = []
        deferred = []
        for piece in leftovers:
            if len(piece.ids) <= remaining_capacity:
                remaining_capacity -= len(piece.ids)
                packed.append(piece)
            else:
                deferred.append(piece)
        yield None, packed
        leftovers = deferred


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch],
    tokenizer_json: str,
    base_id: int,
    settings: PackingSettings,
) -> Iterator[Piece]:
    encoder, row_ids = None, count(base_id)
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"], 8 << 20)
    ):
        encoder = encoder or TextEncoder(tokenizer_json)
        for doc_id, encoded, row_id in zip(
            rows["doc_id"].to_pylist(), encoder.encode(rows["text"]), row_ids
        ):
            token_ids = np.append(encoded, np.int32(settings.end_id))
            start = 0
            for length in piece_lengths(len(token_ids), settings):
                # Copy the slice: a view would keep the whole document in memory while this piece is buffered.
                yield Piece(
                    doc_id,
                    row_id,
                    len(token_ids),
                    start,
                    token_ids[start : start + length].copy(),
                )
                start += length


def _build_sequence_row(
    sequence_id: int,
    size_class: int | None,
    pieces: list[Piece],
    settings: PackingSettings,
) -> dict:
    piece_rows, offset = [], 0
    for piece in pieces:
        checksum = zlib.crc32(piece.ids.astype("<u4"))
        piece_rows.append(
            (
                piece.doc_id,
                piece.start,
                len(piece.ids),
                checksum,
                piece.doc_tokens,
                offset,
                piece.row_id,
            )
        )
        offset += len(piece.ids)
    padding = np.full(
        0 if offset.bit_count() == 1 else settings.capacity - offset,
        settings.pad_id,
        np.int32,
    )
    input_ids = np.concatenate([*(piece.ids for piece in pieces), padding])
    return {
        "sequence_id": sequence_id,
        "size_class": size_class,
        "input_ids": input_ids,
        "pieces": piece_rows,
    }
