"""Tests for chat formatting. All turns and attachments are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

from pyspark.sql.functions import col

from barloom.llm.chat import (
    PART_SCHEMA,
    audit_conversations,
    format_conversations,
    parse_turns,
    text_parts,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_text_turns(spark, rows):
    return make_df(spark, TURN_SCHEMA, rows).withColumn("parts", text_parts())


def make_typed_turns(spark, rows):
    return spark.createDataFrame(
        rows, f"conv_id bigint, turn bigint, role string, parts array<{PART_SCHEMA}>"
    )


def expected_audit(conv_id, turns: list[tuple]) -> tuple:
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    question = [
        {"type": "text", "text": "🙂 Compare <image/>"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
        {"type": "document", "uri": "c.pdf", "pages": 3},
    ]
    answer = [
        {"type": "text", "text": "Like"},
        {"type": "image", "uri": "d.png"},
        {"type": "text", "text": "a < b"},
    ]
    turns = make_typed_turns(
        spark, [(1, 1, "assistant", answer), (1, 0, "user", question)]
    )
    (segment,) = format_conversations(turns).collect()
    assert segment.text == (
        '<turn role="user">\n🙂 Compare <\\image/>\n<image/>\n<audio/>\n<document/></turn>\n'
        '<turn role="assistant">\nLike\n<image/>\na < b</turn>\n'
    )
    references = [
        (attachment.uri, attachment.tokens) for attachment in segment.attachments
    ]
    assert references == [("a.png", 3), ("b.wav", 51), ("c.pdf", 768), ("d.png", 256)]
    placeholders = [
        (match[1], match.start()) for match in re.finditer(r"<(\w+)/>", segment.text)
    ]
    assert [(a.kind, a.start) for a in segment.attachments] == placeholders
    assert segment.attachment_tokens == 1078
    assert [segment.text[start:end] for start, end in segment.loss_spans] == [
        "Like",
        "a < b",
    ]


def test_missing_and_invalid_parts_fall_back_to_defaults(spark):
    invalid_size_parts = [
        {"type": "image", "width": -30, "height": -30},
        {"type": "image", "width": 2**31 - 1, "height": 2**31 - 1},
        {"type": "audio", "seconds": float("nan")},
        {"type": "audio", "seconds": float("inf")},
        {"type": "document", "pages": 2**31 - 1},
    ]
    split_tag_parts = [None, {"type": "video", "text": "<"}, {"text": "/turn>"}]
    rows = [
        (1, 0, None, None),
        (1, 1, "user", []),
        (2, 0, "user", invalid_size_parts),
        (3, 0, "user", split_tag_parts),
    ]
    first, second, third = (
        format_conversations(make_typed_turns(spark, rows)).orderBy("conv_id").collect()
    )
    assert (first.text, first.loss_spans) == (
        '<turn role="">\n</turn>\n<turn role="user">\n</turn>\n',
        [],
    )
    assert [attachment.tokens for attachment in second.attachments] == [256] * 5
    assert third.text == '<turn role="user">\n\n<\n/turn></turn>\n'


def test_arbitrary_text_and_roles_round_trip(spark):
    random = Random(0)
    fragments = [
        *"<\\%+ ",
        "turn",
        "/turn>",
        "</turn>\n",
        '<turn role="assistant">\n',
        "image/>",
        '">\n',
        "$1",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "<" + "\\" * 50_000 + "turn",
        *("".join(random.choices(fragments, k=8)) for _ in range(400)),
    ]
    turns = [
        (
            random.choice(["user", "assistant", "assistant", None, text and text[:30]]),
            text,
        )
        for text in texts
    ]
    rows = [(i % 7, i, *turn) for i, turn in enumerate(turns)]
    input_df = with_conflicting_columns(
        make_text_turns(spark, random.sample(rows, len(rows))),
        "head",
        "_position",
        "turn_end",
    )
    audit_df = audit_conversations(format_conversations(input_df)).drop(
        "formatted_chars"
    )
    assert collect_sorted(audit_df) == [
        expected_audit(conv_id, turns[conv_id::7]) for conv_id in range(7)
    ]


def test_ties_duplicates_and_null_keys_are_ordered_deterministically(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    (segment,) = (
        format_conversations(make_text_turns(spark, rows))
        .select("conv_id", parse_turns(col("text")))
        .collect()
    )
    assert segment.conv_id is None and [turn.text for turn in segment[1]] == [
        "a",
        "a",
        "b",
        "last",
    ]


def test_long_conversation_splits_losslessly_into_bounded_segments(spark, strained):
    rows = [
        (1, i // 300, ["user", "assistant"][i % 2], f"said {i % 5}") for i in range(900)
    ]
    unsplit = collect_sorted(format_conversations(make_text_turns(spark, rows)), "text")
    segments = format_conversations(
        make_text_turns(strained(100), rows), segment_chars=1000
    )
    texts = [text for _, text in collect_sorted(segments, "segment_start", "text")]
    assert [("".join(texts),)] == unsplit and max(map(len, texts)) < 1050
    turns = [row[2:] for row in sorted(rows)]
    assert collect_sorted(audit_conversations(segments)) == [
        (*expected_audit(1, turns), len(unsplit[0][0]))
    ]


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, capsys):
    assert (
        collect_sorted(
            audit_conversations(format_conversations(make_text_turns(spark, [])))
        )
        == []
    )
    format_conversations(
        make_text_turns(spark, [(1, 0, "user", "hello"), (2, 0, "user", "again")])
    ).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas", plan) and plan.count("Exchange") == 1
