"""Convert raw documents into packed training sequences: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage consumes the full output of the previous one. Outputs are checkpointed to Parquet, which limits
recomputation after a failure to one stage and lets an interrupted run resume from its last completed stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from barloom.llm.inputs import read_corpus_table
from barloom.llm.jobs import QUALITY, TOKENIZER
from barloom.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from barloom.llm.packing import list_pieces, pack_documents
from barloom.llm.quality_classifier import train_quality_classifier
from barloom.llm.secret_scan import SecretScanner
from barloom.llm.simhash import drop_near_duplicates
from barloom.llm.texts import limit_arrow_batch_bytes
from barloom.llm.tokens import read_tokenizer
from barloom.scaling.scratch import new_scratch_path
from barloom.session import build_session
from barloom.sources.files import escape_glob, find_paths
from barloom.sources.inputs import ensure_min_parallelism


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop documents that score below the threshold."""
    docs = _repartition_documents(spark, docs)
    model = train_quality_classifier(docs, QUALITY.training_labels(spark, sf_dir))
    return docs.filter(model.score("text") >= QUALITY.threshold)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(_repartition_documents(spark, docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder without dropping the documents that contain them."""
    return SecretScanner().redact(_repartition_documents(spark, docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample sources to match cyclic weights of 1, 2 and 3. Repeated documents keep their ID."""
    docs = _repartition_documents(spark, docs)
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents. Returns one row per segment, with its token IDs and position in its sequence."""
    return list_pieces(
        pack_documents(_repartition_documents(spark, docs), read_tokenizer(TOKENIZER)),
        with_ids=True,
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Outputs are written under ``output_dir``, which defaults to a new shared scratch directory. Stages that have
    already completed there are skipped.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, apply_stage in STAGES:
        stage_dir = f"{output_dir}/{stage_name}"
        if not find_paths(spark, stage_dir, "attempt-*/_SUCCESS"):
            attempt = len(find_paths(spark, stage_dir, "attempt-*")) + 1
            apply_stage(spark, docs, sf_dir).write.parquet(
                f"{stage_dir}/attempt-{attempt}"
            )
        successful_attempt = find_paths(spark, stage_dir, "attempt-*/_SUCCESS")[
            0
        ].removesuffix("/_SUCCESS")
        docs = spark.read.parquet(escape_glob(f"{stage_dir}/{successful_attempt}"))
    return docs


def _repartition_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    limit_arrow_batch_bytes(spark)
    return ensure_min_parallelism(docs, "doc_id")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder of the tables documents and labels")
    parser.add_argument("output_dir", help="folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
