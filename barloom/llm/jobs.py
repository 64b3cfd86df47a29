"""Jobs that run each corpus operator on a full table in a data directory, using production settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from barloom.llm.capture_index import index_captures
from barloom.llm.chat import format_conversations, text_parts
from barloom.llm.inputs import read_corpus_table, read_documents, read_labels
from barloom.llm.mixing import MixSettings, assign_cyclic_weights, plan_mix
from barloom.llm.packing import PackingSettings, list_pieces, pack_documents
from barloom.llm.pivot_index import PivotIndex, quantize
from barloom.llm.quality_classifier import train_quality_classifier
from barloom.llm.quality_rules import QualityRules, apply_quality_rules
from barloom.llm.secret_scan import SECRET_PATTERNS, SecretScanner
from barloom.llm.simhash import SimHashSettings, group_near_duplicates
from barloom.llm.tokens import read_tokenizer
from barloom.llm.toxicity import train_toxicity_classifier
from barloom.llm.training import SampleBounds
from barloom.llm.warc import write_archives
from barloom.scaling.scratch import new_scratch_path
from barloom.sources.files import escape_glob
from barloom.sources.inputs import ensure_min_parallelism

TOKENIZER = "byte_bpe_50k.json"


@dataclass(frozen=True)
class LabelConfig:
    """A classifier's label column, the fold held out from training, and the score threshold for predicting label 1."""

    column: str
    folds: int
    held_out_fold: int
    threshold: float

    def held_out(self) -> Column:
        return (crc32(col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_labels(spark, data_dir, self.column).filter(~self.held_out())

    def report(self, docs: DataFrame, score: Column) -> DataFrame:
        scored = docs.select(
            "doc_id", self.held_out().alias("held_out"), score.alias("score")
        )
        return scored.withColumn(
            "predicted", (col("score") >= self.threshold).cast("int")
        )


QUALITY = LabelConfig("quality", folds=5, held_out_fold=0, threshold=0.3)
TOXICITY = LabelConfig("toxic", folds=3, held_out_fold=1, threshold=0.7)


def quality_scores(
    spark: SparkSession, data_dir: str, bounds: SampleBounds = SampleBounds()
) -> DataFrame:
    """Train a subword quality classifier, holding out a fifth of the labels, and score every document."""
    docs = read_documents(spark, data_dir)
    model = train_quality_classifier(
        docs, QUALITY.training_labels(spark, data_dir), bounds=bounds
    )
    return QUALITY.report(docs, model.score("text"))


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = group_near_duplicates(read_documents(spark, data_dir), settings)
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to every conversation and mark the spans to train on."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return format_conversations(turns.withColumn("parts", text_parts("text")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as kind:start:end spans, with counts and a digest of known-pattern matches."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    scanned = read_documents(spark, data_dir).select(
        "doc_id", SecretScanner().findings("text").alias("findings")
    )
    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Mark each document as kept or rejected, using fixed rules and outlier detection per language and source."""
    return apply_quality_rules(read_documents(spark, data_dir), rules)


def source_mix(
    spark: SparkSession, data_dir: str, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the number of words sampled per document for a mix whose source weights cycle through 1, 2 and 3."""
    docs = read_documents(spark, data_dir)
    plan = plan_mix(docs, assign_cyclic_weights(docs), settings)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact top-``k`` neighbours of each embedding with an id divisible by ``query_every``, except itself."""
    index = PivotIndex.build(quantize(read_corpus_table(spark, data_dir, "embeddings")))
    return index.search(index.entries.filter(col("vec_id") % query_every == 0), k)


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    settings: PackingSettings = PackingSettings(),
    tokenizer: str = TOKENIZER,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences, write them to ``output_dir`` if set, and return their pieces."""
    sequences = pack_documents(
        read_documents(spark, data_dir),
        read_tokenizer(tokenizer, tokenizer_dir),
        settings,
    )
    if output_dir:
        sequences.write.parquet(f"{output_dir}/sequences")
        sequences = spark.read.parquet(escape_glob(f"{output_dir}/sequences"))
    return list_pieces(sequences)


def toxicity_scores(
    spark: SparkSession, data_dir: str, bounds: SampleBounds = SampleBounds()
) -> DataFrame:
    """Score every document's toxicity with a counterfactually regularised classifier, holding out one fold of three."""
    docs = read_documents(spark, data_dir)
    model = train_toxicity_classifier(
        docs, TOXICITY.training_labels(spark, data_dir), bounds=bounds
    )
    return TOXICITY.report(docs, model.score("text"))


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier_index: str | None = None,
) -> DataFrame:
    """Write all pages to WARC archives in ``output_dir``, read them back, and return the sorted capture index.

    ``earlier_index`` is the path to the index of a previous crawl, whose captures are merged in.
    """
    pages = ensure_min_parallelism(
        read_corpus_table(spark, data_dir, "pages"), "page_id"
    )
    prior_captures = (
        spark.read.parquet(escape_glob(earlier_index)) if earlier_index else None
    )
    index = index_captures(
        write_archives(pages, output_dir or new_scratch_path(spark, "archives")),
        prior_captures,
    )
    leading_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(
        *leading_cols, *(name for name in index.columns if name not in leading_cols)
    )
