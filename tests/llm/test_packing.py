from __future__ import annotations

import struct
import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barloom.llm.jobs import TOKENIZER
from barloom.llm.packing import (
    PackingSettings,
    list_pieces,
    pack_documents,
    piece_lengths,
)
from barloom.llm.tokens import TextEncoder, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    " ",
    " ",
    "\x1f",
    "\x85",
    "￿",
    "'s",
    "'",
    "a",
    "É",
    "12",
    "—",
    "漢",
    "🙂",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer(TOKENIZER)


def reference_token_ids(definition: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    random = Random(0)
    definition = read_tokenizer(name)
    texts = [
        "",
        "a <|endoftext|> b",
        *(
            f"x{chr(codepoint)} {chr(codepoint)}1 {chr(codepoint)}y"
            for codepoint in range(0x2100)
        ),
    ]
    texts += ["".join(random.choices(TEXT_FRAGMENTS, k=i % 12)) for i in range(5000)]
    encoder = TextEncoder(definition)
    for batch in (texts, [""], [" "], []):
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(batch, pa.string()))
        ] == reference_token_ids(definition, batch)


@settings(deadline=None)
@given(st.integers(1, 20_000), st.integers(1, 4096), st.sampled_from([0, 0.01, 0.2]))
def test_pieces_cover_document_within_waste_limit(num_tokens, capacity, max_waste):
    lengths = list(
        piece_lengths(num_tokens, PackingSettings(capacity, max_waste=max_waste))
    )
    assert sum(lengths) == num_tokens and 0 < min(lengths) and max(lengths) <= capacity
    assert (
        sum(capacity // (capacity // length) - length for length in lengths)
        <= max_waste * num_tokens
    )


def test_packing_is_lossless_with_high_sequence_utilization(spark, definition):
    random = Random(0)
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    rows += [
        (doc_id, generate_text(random, doc_id % 700)) for doc_id in range(20, 1500, 3)
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "start", "length", "pieces", "sequence_id"
    )
    sequences = pack_documents(docs, definition).collect()
    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        assert sequence.size_class in (None, len(sequence.pieces))
        offset = 0
        for piece in sequence.pieces:
            ids = sequence.input_ids[offset : offset + piece.length]
            assert (piece.offset, piece.ids_crc32) == (
                offset,
                zlib.crc32(struct.pack(f"<{piece.length}I", *ids)),
            )
            assert sequence.size_class in (None, 2048 // piece.length)
            pieces_by_doc[piece.doc_id, piece.doc_tokens, piece.row_id][
                piece.start
            ] = ids
            offset += piece.length
        assert set(sequence.input_ids[offset:]) <= {0}
    reconstructed = [
        (*key[:2], *(i for start in sorted(pieces) for i in pieces[start]))
        for key, pieces in pieces_by_doc.items()
    ]
    expected = reference_token_ids(definition, [text for _, text in rows])
    assert Counter(reconstructed) == Counter(
        (doc_id, len(ids) + 1, *ids, 1) for (doc_id, _), ids in zip(rows, expected)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(len(ids) + 1 for ids in expected) > 0.98 * 2048 * len(sequences)


@pytest.mark.parametrize("words, padded", [(3, 4), (4, 2048), (2047, 2048)])
def test_sequence_is_padded_unless_length_is_power_of_two(
    spark, definition, words, padded
):
    sequences = pack_documents(documents(spark, [(1, " the" * words)]), definition)
    assert len(sequences.first().input_ids) == padded
    assert list_pieces(sequences, with_ids=True).first().ids == [262] * words + [1]


def test_partition_packing_is_order_independent_and_needs_no_shuffle(
    spark, definition, capsys
):
    rows = [(doc_id, "word " * (doc_id * 37 % 900)) for doc_id in range(60)]
    forward_df, reversed_df = (
        pack_documents(documents(spark, rows[::step]).coalesce(1), definition)
        for step in (1, -1)
    )
    assert forward_df.collect() == reversed_df.collect()
    forward_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert pack_documents(documents(spark, []), definition).collect() == []
