"""Detect and redact credentials using known patterns and entropy.

A candidate is a run of characters from one class, such as hexadecimal digits. A sliding window updates the character
counts and Shannon entropy in constant time per step. The candidate is flagged if any window's entropy is close to
that of random characters from its class, so a key is detected even inside a long, low-entropy string. An allow-list
suppresses common false positives; it never suppresses matches of the known patterns.

Scanning takes one pass with no shuffle, and a linear-time prefilter skips texts that cannot match.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length

from barloom.llm.texts import per_text


class SecretPattern(NamedTuple):
    """A regex for a known secret format. Its ``value`` group must match at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """A regex character class (without brackets), a window size, and an entropy threshold in bits per character."""

    characters: str
    window: int
    min_entropy: float


class Finding(NamedTuple):
    """A matched span in code points, end exclusive. The secret value begins at ``value_start``, after any key name."""

    kind: str
    start: int
    end: int
    value_start: int


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretPattern("access", r"(?P<value>AKIA[A-Z0-9]{14,})", 18),
    SecretPattern("hex", r"(?P<value>[0-9a-f]{16,})", 16),
)

# Hexadecimal, base32 or base36, and base64. About 99% of random windows in each class reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("0-9A-Fa-f", 24, 3.0),
    CharacterClass("0-9A-Z", 20, 3.4),
    CharacterClass("0-9A-Za-z+/_-", 24, 3.85),
)

# Candidates that fully match one of these patterns are not reported.
ALLOW_LIST = (
    r"[0-9]+|[A-Z_-]+|[a-z/_+-]+",  # plain numbers, constants and paths
    r"(?:[A-Z]?[a-z]{2,}(?![a-z])[0-9]{0,4}(?![0-9])|[/_+-][0-9]*(?![0-9]))+",  # identifiers and slugs made of words
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",  # UUIDs
    r"sha(?:256|384|512)-.*",  # Subresource Integrity hashes
    r"(?i:.*(?:example|placeholder|abcdefgh|01234567).*)",  # documentation placeholders and alphabet sequences
)

_FINDINGS_SCHEMA = "array<struct<kind:string,start:long,end:long,value_start:long>>"


@dataclass(frozen=True)
class SecretScanner:
    """A configurable secret detector. Patterns in ``shapes`` must be valid in both Python and RE2."""

    shapes: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def findings(self, text: Column | str = "text") -> Column:
        """Return an array of findings per text, sorted by start, then by order in ``shapes``, with "entropy" last.

        Findings of the same kind never overlap. Null or empty text gives an empty array.
        """

        def find_secrets(texts: pa.Array) -> pa.Array:
            findings_by_index = {
                index: findings for index, _, findings in self._scan_all(texts)
            }
            finding_type = pa.struct(
                {
                    name: pa.string() if name == "kind" else pa.int64()
                    for name in Finding._fields
                }
            )
            return pa.array(
                [findings_by_index.get(index, []) for index in range(len(texts))],
                pa.list_(finding_type),
            )

        return per_text(find_secrets, text, _FINDINGS_SCHEMA)

    def redact(self, docs: DataFrame, replacement: str = "[REDACTED]") -> DataFrame:
        """Replace every secret in the ``text`` column and update ``n_chars``, if present, for the redacted rows.

        No rows are dropped. Other columns and null texts are unchanged.
        """

        def redact_batch(texts: pa.Array) -> pa.Array:
            redacted_by_index = {}
            for index, text, findings in self._scan_all(texts):
                bounds = [
                    0,
                    *(
                        pos
                        for span in _merge_spans(
                            (f.value_start, f.end) for f in findings
                        )
                        for pos in span
                    ),
                    None,
                ]
                redacted_by_index[index] = replacement.join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            return pa.array(
                [redacted_by_index.get(index) for index in range(len(texts))],
                texts.type,
            )

        redacted = per_text(redact_batch, "text", "string")
        updates = {"text": redacted, "n_chars": length(redacted)}
        return docs.withColumns(
            {
                name: coalesce(col, name)
                for name, col in updates.items()
                if name in docs.columns
            }
        )

    def scan(self, text: str) -> list[Finding]:
        """Return the findings in a single text, sorted by start position."""
        findings = [
            Finding(rule.kind, *match.span(), match.start("value"))
            for rule in self.shapes
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if len(match["value"]) >= rule.min_length
        ]
        findings += [
            Finding("entropy", start, end, start)
            for start, end in _merge_spans(self._disordered(text))
        ]
        return sorted(findings, key=lambda finding: finding.start)

    def _disordered(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield spans of candidates with a high-entropy window, unless they or their enclosing run are allow-listed."""
        for run in re.finditer(self._long_strings(), text) if self.classes else ():
            if self._allowed(run[0]):
                continue
            for characters, window_size, min_entropy in self.classes:
                for candidate in re.compile(
                    f"[{characters}]{{{window_size},}}"
                ).finditer(text, *run.span()):
                    is_high_entropy = any(
                        entropy >= min_entropy
                        for entropy in window_entropies(candidate[0], window_size)
                    )
                    if is_high_entropy and not self._allowed(candidate[0]):
                        yield candidate.span()

    def _allowed(self, candidate: str) -> bool:
        return any(re.fullmatch(pattern, candidate) for pattern in self.allow_list)

    def _long_strings(self) -> str:
        """Build a regex for runs of characters from any class that are long enough to contain a candidate."""
        characters = "".join(
            re.sub(r"^-|(?<!\\)-$", r"\\-", char_class.characters)
            for char_class in self.classes
        )
        return f"[{characters}]{{{min(char_class.window for char_class in self.classes)},}}"

    def _scan_all(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Finding]]]:
        patterns = [rule.pattern.replace("?P<value>", "") for rule in self.shapes]
        may_match = pc.match_substring_regex(
            texts, "|".join(patterns + ([self._long_strings()] if self.classes else []))
        )
        for index, text in zip(
            pc.indices_nonzero(may_match).to_pylist(),
            texts.filter(may_match).to_pylist(),
        ):
            if findings := self.scan(text):
                yield index, text, findings


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window in bits per character, updating counts incrementally."""
    # Entropy is log2(n) - sum(c * log2(c)) / n. The sum is fixed-point (units of 2^-40) to avoid floating-point drift.
    terms = [
        round(count * math.log2(count or 1) * 2**40) for count in range(window_size + 1)
    ]
    counts = Counter(text[: window_size - 1])
    total = sum(terms[count] for count in counts.values())
    for outgoing, incoming in zip(text, text[window_size - 1 :]):
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        yield math.log2(window_size) - total / 2**40 / window_size
        counts[outgoing] -= 1
        total -= terms[counts[outgoing] + 1] - terms[counts[outgoing]]


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
