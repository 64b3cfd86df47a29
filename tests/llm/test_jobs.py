"""Integration tests for the corpus jobs and pipeline on the sample data."""

from __future__ import annotations

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barloom.llm import definitions, jobs
from barloom.llm.__main__ import main
from barloom.llm.capture_index import fetch_payloads
from barloom.llm.secret_scan import SecretScanner
from barloom.llm.simhash import group_near_duplicates
from tests.builders import make_arrow_table, collect_sorted
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, run_sql


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.nearest_vectors, definitions.NEAREST_VECTORS_SQL),
        (jobs.archived_pages, definitions.PAGE_RECORDS_SQL),
        (jobs.quality_verdicts, definitions.TEXT_COUNTS_SQL),
    ],
    ids=["vectors", "pages", "counts"],
)
def test_leading_output_columns_match_sql_definition(spark, sample, job, sql):
    result = job(spark, sample)
    expected = run_sql(sql, sample)
    assert collect_sorted(result, *result.columns[: len(expected[0])]) == expected


@pytest.mark.parametrize(
    "job, labelling",
    [(jobs.quality_scores, jobs.QUALITY), (jobs.toxicity_scores, jobs.TOXICITY)],
)
def test_classifiers_have_high_per_class_recall_on_held_out_documents(
    spark, data_root, job, labelling
):
    labels = spark.read.parquet(str(data_root / "sf0.1/labels.parquet"))
    held_out = (
        job(spark, str(data_root / "sf0.1"))
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert (held_out.predicted == held_out[labelling.column]).groupby(
        held_out[labelling.column]
    ).mean().min() > 0.9


@pytest.mark.parametrize(
    "job, labelling",
    [(jobs.quality_scores, jobs.QUALITY), (jobs.toxicity_scores, jobs.TOXICITY)],
)
def test_held_out_labels_language_and_source_do_not_leak_into_scores(
    spark, data_root, tmp_path, job, labelling
):
    def is_held_out(doc_id: int) -> bool:
        return (
            zlib.crc32(str(doc_id).encode()) % labelling.folds
            == labelling.held_out_fold
        )

    labels = pq.read_table(data_root / "sf0.001/labels.parquet").to_pylist()
    flipped_labels = [
        {**row, labelling.column: row[labelling.column] ^ is_held_out(row["doc_id"])}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    texts = pq.read_table(
        data_root / "sf0.001/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(texts, tmp_path / "documents.parquet")
    scores = collect_sorted(job(spark, str(tmp_path)))
    assert scores == collect_sorted(job(spark, str(data_root / "sf0.001")))
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, _, _ in scores)


def test_secret_findings_count_and_hash_only_known_patterns(spark, tmp_path):
    # These credentials are fake.
    text = "é Token=00ff00ff00ff00ff AKIAAAAAAAAAAAAAAA q7Zp2LxV9mKd4RtY8bNc3WfH6sJg"
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, [(1, text), (2, None)]),
        tmp_path / "documents.parquet",
    )
    pattern_findings = "assign:2:24,hex:8:24,access:25:43"
    assert collect_sorted(jobs.secret_findings(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            1,
            sha256(pattern_findings.encode()).hexdigest(),
            f"{pattern_findings},entropy:44:72",
        ),
        (2, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]


def test_results_are_unchanged_after_repeated_shuffle_output_loss(
    spark, strained, data_root
):
    session = strained(100)
    data_dir = str(data_root / "sf0.001")
    retry_sensitive_jobs = [
        jobs.near_duplicate_groups,
        jobs.source_mix,
        jobs.packed_pieces,
        jobs.archived_pages,
    ]

    def run_job(job) -> list[tuple]:
        result = job(session, data_dir)
        if job is jobs.archived_pages:
            # A record's archive location depends on Spark's partitioning, but its payload must not.
            result = result.join(fetch_payloads(result, result), "serial").drop(
                "archive", "offset", "serial"
            )
        return collect_sorted(result)

    spark_env = spark.sparkContext._jsc.sc().env()
    with ThreadPoolExecutor(max_workers=len(retry_sensitive_jobs)) as pool:
        expected = list(pool.map(run_job, retry_sensitive_jobs))
        futures = [pool.submit(run_job, job) for job in retry_sensitive_jobs]
        while wait(futures, timeout=1).not_done:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert [future.result() for future in futures] == expected


def test_cli_runs_corpus_job_with_options(spark, sample, tmp_path):
    assert (
        main(
            [
                "packed_pieces",
                sample,
                "--capacity",
                "500",
                "--output-dir",
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    max_length_df = spark.read.parquet(str(tmp_path / "sequences")).selectExpr(
        "max(size(input_ids))"
    )
    assert collect_sorted(max_length_df.toDF("longest")) == [(500,)]


def test_cli_merges_crawl_into_existing_index(spark, data_root, tmp_path):
    def index_crawl(name: str, *options: str) -> list[tuple]:
        output_args = [
            "--output-dir",
            str(tmp_path / name),
            "--save-result",
            str(tmp_path / f"{name} index"),
        ]
        assert (
            main(
                ["archived_pages", str(data_root / "sf0.001"), *output_args, *options],
                spark,
            )
            == 0
        )
        return [
            row[1:]
            for row in collect_sorted(
                spark.read.parquet(output_args[-1]), "serial", "url_key"
            )
        ]

    first_url_keys = index_crawl("first")
    assert index_crawl(
        "second", "--earlier-index", str(tmp_path / "first index")
    ) == sorted(first_url_keys * 2)


def test_pipeline_applies_each_stage_and_resumes_on_rerun(spark, sample, tmp_path):
    pieces = corpus_pipeline.run(spark, sample, str(tmp_path))
    docs, labels = (
        spark.read.parquet(f"{sample}/{name}.parquet")
        for name in ("documents", "labels")
    )
    filtered, deduped, redacted, mixed = (
        spark.read.parquet(str(tmp_path / name / "attempt-1"))
        for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert all(df.dtypes == docs.dtypes for df in (filtered, deduped, redacted, mixed))

    before, after = (
        Counter(collect_sorted(df.join(labels, "doc_id"), "quality"))
        for df in (docs, filtered)
    )
    assert after[0,] <= 0.05 * before[0,] and after[1,] >= 0.99 * before[1,]
    assert collect_sorted(deduped, "doc_id") == collect_sorted(
        group_near_duplicates(filtered).select("component_id").distinct()
    )
    assert (
        collect_sorted(redacted, "doc_id") == collect_sorted(deduped, "doc_id")
        and deduped.count() < filtered.count()
    )
    leak_counts = [
        sum(bool(SecretScanner().scan(text)) for (text,) in collect_sorted(df, "text"))
        for df in (deduped, redacted)
    ]
    assert leak_counts[0] > 0 == leak_counts[1]
    copy_counts = Counter(collect_sorted(mixed))
    assert set(copy_counts) < set(collect_sorted(redacted)) and max(
        copy_counts.values()
    ) in (2, 3)
    assert collect_sorted(pieces.where("start = 0"), "doc_id") == collect_sorted(
        mixed, "doc_id"
    )

    (tmp_path / "packing/attempt-1/_SUCCESS").unlink()
    assert corpus_pipeline.run(spark, sample, str(tmp_path)).count() == pieces.count()
    assert [path.parent.name for path in tmp_path.glob("*/attempt-2")] == ["packing"]


@pytest.mark.parametrize(
    "rows",
    [[], [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]],
    ids=["empty", "odd"],
)
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, rows):
    conflicting_schema = f"{DOCUMENT_SCHEMA}, n_chars bigint, score int, member int, row int, copies int, size int, label int"
    pq.write_table(
        make_arrow_table(conflicting_schema, rows), tmp_path / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int, toxic int", []),
        tmp_path / "labels.parquet",
    )
    packed = collect_sorted(
        corpus_pipeline.run(spark, str(tmp_path)).where("start = 0"), "doc_id"
    )
    assert [doc_id for (doc_id,) in packed] == (
        [0, 3, 4, 5, 6, 7, 8, None] if rows else []
    )
