"""Batch encoding of texts into token ids."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from barloom.llm.texts import get_bytes_and_offsets, dictionary_encode

# The pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches anything outside the Latin letters and common punctuation whose classes are stable across Unicode versions.
_UNCOMMON_CHAR_PATTERN = r"[^\t\n\r -~\x{A1}-\x{24F}\x{2010}-\x{2027}]"
_SEPARATOR = "\uffff"


def read_tokenizer(filename: str, folder: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


class TextEncoder:
    """Encodes texts to the same ids as ``tokenizers``, adding no special tokens and treating their strings as text.

    A byte-level tokenizer never merges across the start of a word. For these tokenizers, each distinct word in a
    batch is encoded only once, and words with only common characters are encoded by ``tiktoken``, which is faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = _to_tiktoken_encoding(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. Texts must not be null."""
        if self._merger is None:
            return list(self._encode_each(texts).to_numpy(zero_copy_only=False))
        words, first_word_indices = _split_before_words(texts)
        codes, distinct_words = dictionary_encode(words)
        has_uncommon = pc.match_substring_regex(
            distinct_words, _UNCOMMON_CHAR_PATTERN
        ).to_numpy(zero_copy_only=False)
        encoded = [
            self._merge_each(distinct_words.filter(~has_uncommon)),
            self._encode_each(distinct_words.filter(has_uncommon)),
        ]
        positions = (
            np.where(
                has_uncommon,
                len(encoded[0]) + np.cumsum(has_uncommon),
                np.cumsum(~has_uncommon),
            )
            - 1
        )
        ids_per_word = pa.concat_arrays(encoded).take(positions[codes])
        return np.split(
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[first_word_indices],
        )[1:]

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        ids = [
            np.int32(self._tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.large_list(pa.int32()))

    def _merge_each(self, words: pa.Array) -> pa.Array:
        joined = _SEPARATOR.join(["", *words.to_numpy(zero_copy_only=False), ""])
        ids = self._merger.encode_to_numpy(
            joined, allowed_special={_SEPARATOR}, disallowed_special=()
        )
        is_separator = ids == self._merger.max_token_value
        offsets = np.flatnonzero(is_separator) - np.arange(len(words) + 1)
        return pa.LargeListArray.from_arrays(offsets, ids[~is_separator].view(np.int32))


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer to ``tiktoken``. Returns None unless it is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        != ("ByteLevel", False)
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or not all(token["special"] for token in config["added_tokens"])
        or "merges" not in model
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    ):
        return None
    # In the vocabulary, printable non-space bytes map to themselves and the rest to code points starting at U+0100.
    printable_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    code_point_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable_bytes)), 0x100)
    )
    merged_tokens = [
        "".join(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    tokens = [*map(chr, printable_bytes), *map(chr, code_point_to_byte), *merged_tokens]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in zip(tokens, ids)
    }
    special_tokens = {_SEPARATOR: max(ids) + 1}
    return tiktoken.Encoding(
        "merger",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _split_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space next to a visible character. Returns the segments and each text's first segment index.

    Only ASCII and two-byte letters count as visible, since other characters could be Unicode whitespace.
    """
    data, offsets = get_bytes_and_offsets(texts)
    space_offsets = np.flatnonzero(data[1:-1] == 0x20) + 1
    prev_byte = data[space_offsets - 1]
    next_byte = data[space_offsets + 1]
    can_split = (
        (prev_byte > 0x20) & (prev_byte < 0x7F)
        | (next_byte > 0x20) & (next_byte < 0x7F)
        | (next_byte >= 0xC3) & (next_byte < 0xE0)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[can_split]] = True
    # Never split before a text's final space: the byte after it belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments, np.searchsorted(boundaries, offsets[:-1])
