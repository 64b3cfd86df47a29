"""Apply a chat template to multimodal training conversations, using only built-in Spark functions.

A turn is rendered as::

    <turn role="user">
    What does this show?
    <image/></turn>

A visitor renders each content part as text or a placeholder, and parts are joined with newlines. Text that looks
like a template tag is escaped by inserting a backslash after its ``<``, even if backslashes are already present.
This prevents content from injecting a turn or placeholder, is reversible, and leaves all other text unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    expr,
    flatten,
    floor,
    greatest,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from barloom.llm.texts import sanitize_text
from barloom.scaling.series import LENGTH, SUM, apply_per_series

PART_SCHEMA = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"

_OPEN = '<turn role="'
_OPEN_END = '">\n'
_CLOSE = "</turn>\n"
_TAG_LOOKAHEAD = r"(?=\\*+(?:/?turn|image/|audio/|document/))"


def escape(text: Column) -> Column:
    """Escape chat template tags in the text."""
    return regexp_replace(text, f"<{_TAG_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return regexp_replace(text, rf"<\\{_TAG_LOOKAHEAD}", "<")


def text_parts(text: Column | str = "text") -> Column:
    """Build the ``parts`` array for a plain-text turn."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


@dataclass(frozen=True)
class PartVisitor:
    """Render content parts by type and compute each attachment's token count.

    Override a ``visit_`` method for models that count tokens differently. Attachments whose size is null,
    non-positive or too large fall back to ``default_tokens``. Parts with an unknown or null type are treated as text.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256
    default_tokens: int = 256

    def visit(self, part: Column) -> Column:
        """Render a part as a struct with ``kind``, ``written``, ``uri`` and ``tokens`` fields."""
        return (
            when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        escaped_text = escape(sanitize_text(part["text"]))
        return _struct(
            kind=lit("text"),
            written=escaped_text,
            uri=lit(None).cast("string"),
            tokens=lit(0),
        )

    def visit_image(self, part: Column) -> Column:
        columns, rows = (
            ceil(greatest(part[dim], lit(0)) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self.placeholder("image", part, columns * rows)

    def visit_audio(self, part: Column) -> Column:
        return self.placeholder(
            "audio", part, ceil(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self.placeholder(
            "document", part, part["pages"].cast("long") * self.tokens_per_page
        )

    def placeholder(self, kind: str, part: Column, tokens: Column) -> Column:
        token_count = when(
            tokens.between(1, 2**31 - 1), tokens.try_cast("int")
        ).otherwise(self.default_tokens)
        return _struct(
            kind=lit(kind),
            written=lit(f"<{kind}/>"),
            uri=part["uri"],
            tokens=token_count,
        )


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_role: str = "assistant",
    segment_chars: int = 131_072,
) -> DataFrame:
    """Apply the chat template to conversation turns and return one row per segment.

    ``turns_df`` must have ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_SCHEMA``).

    A segment contains the complete turns that start in the same window of ``segment_chars`` characters. Nearly all
    conversations fit in one segment; very long ones are distributed across the cluster. The output columns are
    ``conv_id``, ``segment_start`` (offset in the conversation), ``is_whole`` (whether this is the only segment),
    ``text``, ``loss_spans`` (start and end of each text part from ``loss_role``), ``attachments`` (kind, uri, start
    and tokens of each placeholder, in order) and ``attachment_tokens``. Offsets are zero-based code point
    positions, and end offsets are exclusive.

    Turns are sorted by turn number (nulls last), then by role and content; duplicates are kept. A null role, text
    or parts array is treated as empty, and turns with a null ``conv_id`` form one conversation. Other columns are
    ignored.
    """
    rendered_df = _render_turns(turns_df, visitor, loss_role)
    cumulative_df = apply_per_series(
        rendered_df,
        ["conversation"],
        ["unnumbered", "turn", "head", "parts"],
        lambda series: series.running("turn_end", SUM, "turn_chars").rows,
    )
    offsets_df = cumulative_df.withColumn(
        "turn_start", col("turn_end") - col("turn_chars")
    )
    segments_df = offsets_df.groupBy(
        "conversation", floor(col("turn_start") / segment_chars)
    ).agg(
        F.min("turn_start").alias("segment_start"),
        (count("*") == F.max(LENGTH)).alias("is_whole"),
        sort_array(
            collect_list(struct("turn_start", "head", "trained", "parts"))
        ).alias("turns"),
    )
    flattened_df = segments_df.select(
        "conversation.conv_id",
        "segment_start",
        "is_whole",
        array_join(
            transform("turns", lambda turn: _turn_text(turn["head"], turn["parts"])), ""
        ).alias("text"),
        flatten(transform("turns", _parts_with_offsets)).alias("parts"),
    )
    loss_parts = F.filter(
        "parts", lambda part: part["trained"] & (part["kind"] == "text")
    )
    attachment_parts = F.filter("parts", lambda part: part["kind"] != "text")
    return flattened_df.select(
        "conv_id",
        "segment_start",
        "is_whole",
        "text",
        _select_struct_fields(loss_parts, "start", "end").alias("loss_spans"),
        _select_struct_fields(attachment_parts, "kind", "uri", "start", "tokens").alias(
            "attachments"
        ),
        expr("aggregate(parts, 0L, (total, part) -> total + part.tokens)").alias(
            "attachment_tokens"
        ),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of (role, text) structs. Placeholders remain in the text."""

    def parse_turn(turn: Column) -> Column:
        header_and_body = split(turn, _OPEN_END, 2)
        role = url_decode(substr(header_and_body[0], lit(len(_OPEN) + 1)))
        return _struct(role=role, text=unescape(header_and_body[1]))

    return transform(array_remove(split(text, _CLOSE), ""), parse_turn)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by the loss spans."""
    span_texts = transform(
        loss_spans,
        lambda span: text.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    return array_join(transform(span_texts, unescape), "")


def audit_conversations(segments_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums for reconciliation with the source.

    For each conversation, return the turn count, the SHA-256 of the roles and texts (each followed by a newline),
    the length and SHA-256 of the loss text, and the formatted length. Single-segment conversations are hashed
    before the shuffle. Partial SHA-256 hashes cannot be merged, so unlike formatting, auditing requires each
    multi-segment conversation to fit in a single row.
    """

    def hash_if(condition: Column, text: Column) -> Column:
        return when(condition, sha2(text, 256)).otherwise(text)

    parsed_cols = {
        "turns": parse_turns(col("text")),
        "learned": extract_loss_text(col("text"), col("loss_spans")),
    }
    turn_texts = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    segment_stats_df = segments_df.withColumns(parsed_cols).select(
        "conv_id",
        "is_whole",
        length("learned").alias("loss_chars"),
        size("turns").alias("n_turns"),
        length("text").alias("chars"),
        _struct(
            start=col("segment_start"),
            said=hash_if(col("is_whole"), array_join(turn_texts, "")),
            learned=hash_if(col("is_whole"), col("learned")),
        ).alias("segment"),
    )
    conversation_stats_df = segment_stats_df.groupBy("conv_id", "is_whole").agg(
        F.sum("loss_chars").alias("loss_chars"),
        F.sum("n_turns").alias("n_turns"),
        F.sum("chars").alias("formatted_chars"),
        sort_array(collect_list("segment")).alias("segments"),
    )
    return conversation_stats_df.select(
        "conv_id",
        "n_turns",
        hash_if(~col("is_whole"), array_join("segments.said", "")).alias(
            "turns_sha256"
        ),
        "loss_chars",
        hash_if(~col("is_whole"), array_join("segments.learned", "")).alias(
            "loss_sha256"
        ),
        "formatted_chars",
    )


def _render_turns(
    turns_df: DataFrame, visitor: PartVisitor, loss_role: str
) -> DataFrame:
    rendered_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        concat(lit(_OPEN), url_encode(sanitize_text("role")), lit(_OPEN_END)).alias(
            "head"
        ),
        col("role").eqNullSafe(loss_role).alias("trained"),
        transform(coalesce("parts", array()), visitor.visit).alias("parts"),
    )
    return rendered_df.withColumn(
        "turn_chars", length(_turn_text(col("head"), col("parts")))
    )


def _turn_text(header: Column, parts: Column) -> Column:
    return concat(header, array_join(parts["written"], "\n"), lit(_CLOSE))


def _parts_with_offsets(turn: Column) -> Column:
    """Return a turn's parts with start and end offsets relative to the segment."""
    body_offset = (turn["turn_start"] - col("segment_start")).cast("int") + length(
        turn["head"]
    )
    start_offsets = aggregate(
        turn["parts"],
        array(body_offset),
        lambda acc, part: array_append(
            acc, element_at(acc, -1) + length(part["written"]) + 1
        ),
    )

    def add_offsets(part: Column, start: Column) -> Column:
        end = start + length(part["written"])
        return (
            part.withField("trained", turn["trained"])
            .withField("start", start)
            .withField("end", end)
        )

    return array_compact(zip_with(turn["parts"], start_offsets, add_offsets))


def _select_struct_fields(structs: Column, *names: str) -> Column:
    return transform(
        structs, lambda element: _struct(**{name: element[name] for name in names})
    )


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
