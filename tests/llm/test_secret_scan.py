"""All credentials in these tests are fake."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from barloom.llm.secret_scan import SecretScanner, window_entropies
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

RANDOM_KEY = "q7Zp2LxV9mKd4RtY8bNc3WfH6sJg"


def reference_matches(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, re.I | re.A, 2, 12),
        ("access", r"AKIA[A-Z0-9]+", 0, 0, 18),
        ("hex", r"[0-9a-f]+", 0, 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, flags, group, min_length in rules
        for match in re.finditer(pattern, text, flags)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy_findings(text: str, scanner: SecretScanner = SecretScanner()) -> list[str]:
    return [
        text[finding.start : finding.end]
        for finding in scanner.scan(text)
        if finding.kind == "entropy"
    ]


@settings(deadline=None)
@given(st.text("abcdefg", max_size=60), st.integers(1, 12))
def test_incremental_entropies_match_full_recomputation(text, window):
    window_counts = [
        Counter(text[i : i + window]) for i in range(len(text) - window + 1)
    ]
    expected = [
        -sum(n / window * math.log2(n / window) for n in counts.values())
        for counts in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


def test_pattern_findings_match_reference_with_code_point_offsets(spark):
    rng = Random(0)
    fragments = [
        "Token",
        "PASSWD",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "QWERTY7",
        "0123abcd",
        "🙂é",
    ]
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " token=abcdefghijkl"]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(2000)]
    rows = (
        documents(spark, enumerate(texts))
        .orderBy("doc_id")
        .select(SecretScanner().findings())
        .collect()
    )
    actual = [
        [span[:3] for span in findings if span.kind != "entropy"]
        for (findings,) in rows
    ]
    assert actual == [reference_matches(text or "") for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    "alphabet, length",
    [
        ("0123456789ABCDEF", 32),
        (string.ascii_uppercase + "234567", 26),
        (string.ascii_letters + string.digits + "+/", 32),
    ],
)
def test_entropy_scan_detects_random_keys_in_each_alphabet(alphabet, length):
    rng = Random(0)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(500)]
    assert sum(entropy_findings(f"use é {key}.") == [key] for key in keys) >= 490


def test_entropy_scan_detects_key_inside_low_entropy_string():
    padded = "a" * 300 + RANDOM_KEY + "a" * 300
    assert entropy_findings(padded) == [padded]


@pytest.mark.parametrize(
    "harmless",
    [
        "3f2b8c1e-9d47-4a60-b5e3-7c0a1d9e8f62",
        f"sha384-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "QuickBrownFoxJumpsOverLazyDog2",
        "docs/2024/why-jumping-foxes-vex-black-dwarfs",
    ],
)
def test_allow_list_suppresses_false_positives(harmless):
    assert entropy_findings(harmless) == []
    assert entropy_findings(harmless, SecretScanner(allow_list=())) == [harmless]


def test_allow_list_does_not_suppress_pattern_matches():
    assert [
        finding.kind for finding in SecretScanner().scan(f"secret={RANDOM_KEY}EXAMPLE")
    ] == ["assign"]


def test_redact_only_replaces_secrets_and_updates_n_chars(spark):
    text_with_secrets = f'🙂 token = "00ff00ff00ff00ff00" and {RANDOM_KEY}!'
    rows = [
        (1, text_with_secrets),
        (1, text_with_secrets),
        (2, "plain"),
        (3, None),
        (None, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "findings").withColumn(
        "n_chars", lit(99).cast("long")
    )
    redacted_df = SecretScanner().redact(docs)
    expected = '🙂 token = "[REDACTED]" and [REDACTED]!'
    assert redacted_df.dtypes == docs.dtypes
    changed = [(1, expected, len(expected))] * 2
    unchanged = [(*row, 99) for row in rows[2:]]
    assert (
        collect_sorted(redacted_df, "doc_id", "text", "n_chars") == changed + unchanged
    )
    assert SecretScanner().scan(expected) == []
    assert collect_sorted(SecretScanner().redact(documents(spark, []))) == []
