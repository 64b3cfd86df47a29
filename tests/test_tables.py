from __future__ import annotations

import re
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from barloom.errors import ConcurrentWriteError, MissingTableError
from barloom.sources import tables
from barloom.sources.files import escape_glob, find_last_file_number
from barloom.sources.tables import Table, publish, read_published
from tests.builders import make_df, collect_sorted

SCHEMA = "year int, name string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return lambda **options: Table(
        spark, str(tmp_path / "a table [1]"), SCHEMA, **options
    )


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


def test_unwritten_table_reads_as_empty_with_schema(table):
    assert not table().exists()
    assert table().read().dtypes == [
        ("year", "int"),
        ("name", "string"),
        ("value", "int"),
    ]
    assert collect_sorted(table().read()) == []


def test_failed_write_is_not_visible_to_readers(table, rows):
    target = table()
    target.replace(rows((1, "a", 1)))
    with pytest.raises(PySparkException):
        target.replace(
            rows((1, "b", 2), (1, "c", 0)).selectExpr(
                "year", "name", "int(1 DIV value) AS value"
            )
        )
    assert collect_sorted(target.read()) == [(1, "a", 1)]
    target.append(rows((2, "d", 4)))
    assert collect_sorted(target.read()) == [(1, "a", 1), (2, "d", 4)]


def test_orphan_files_not_listed_in_a_manifest_are_ignored(table, rows):
    target = table()
    target.append(rows((1, "a", 1)))
    uncommitted_path = f"{target.path}/commit=00000002-append"
    rows((1, "b", 2)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(uncommitted_path)
    assert collect_sorted(target.read()) == [(1, "a", 1)]
    assert target.unused_folders() == [uncommitted_path]


def test_replacing_table_from_itself_preserves_reader_snapshots(table, rows):
    target = table()
    snapshot = target.replace(rows((1, "a", 1)))
    target.replace(target.read().selectExpr("year", "name", "value + 1 AS value"))
    assert (collect_sorted(snapshot), collect_sorted(target.read())) == (
        [(1, "a", 1)],
        [(1, "a", 2)],
    )


def test_read_published_returns_latest_snapshot_without_explicit_schema(
    spark, table, rows
):
    target = table()
    with pytest.raises(MissingTableError):
        read_published(spark, target.path)
    for value in (1, 2):
        publish(rows((1, "a", value)), target.path)
    assert collect_sorted(read_published(spark, target.path)) == [(1, "a", 2)]
    target.append(rows((1, "b", 3)))
    assert collect_sorted(read_published(spark, target.path)) == [
        (1, "a", 2),
        (1, "b", 3),
    ]


def test_labelled_append_is_idempotent(table, rows):
    target = table()
    for label in ("batch11", "batch1", "batch1"):
        target.append(rows((1, label, 1)), once_as=label)
    assert collect_sorted(target.read(), "name") == [("batch1",), ("batch11",)]


def test_replace_partitions_preserves_other_partitions(table, rows):
    target = table(partition_by="year")
    target.append(rows((1, "a", 1), (2, "b", 2)))
    target.append(rows((2, "c", 3)))
    target.replace_partitions(rows((2, "d", 4), (3, "e", 5)))
    assert collect_sorted(target.append(rows((1, "x", 0)).filter("value > 0"))) == []
    assert collect_sorted(target.read()) == [(1, "a", 1), (2, "d", 4), (3, "e", 5)]


@pytest.mark.parametrize("partition_by", [None, "year"])
def test_upserts_replace_all_rows_for_a_key_and_survive_compaction(
    table, rows, partition_by
):
    target = table(partition_by=partition_by, key=("year", "name"))
    target.append(rows((1, "a", 1), (1, "a", 2), (1, "b", 3), (2, "a", 4)))
    target.append(rows((1, "a", 5)))
    expected = [(1, "a", 5), (1, "b", 3), (2, "a", 4)]
    assert collect_sorted(target.read()) == expected
    target.compact(max_pieces=1)
    assert collect_sorted(target.read()) == expected
    assert any("commit=00000002-append" in folder for folder in target.unused_folders())


@pytest.mark.parametrize("partition_by", [None, "year"])
def test_compaction_does_not_rewrite_large_old_commit(spark, table, rows, partition_by):
    target = table(partition_by=partition_by, key=("year", "name"))
    target.append(
        spark.range(20_000).selectExpr("1 AS year", "string(id) AS name", "0 AS value")
    )
    for value in (1, 2, 3):
        target.append(
            rows((1, "7", value), (1, f"new {value}", value)), once_as=f"batch{value}"
        )
    target.compact(max_pieces=3)
    assert (
        spark.read.parquet(
            f"{escape_glob(target.path)}/commit=00000005-merge-*"
        ).count()
        == 4
    )
    assert target.read().count() == 20_003
    changed_rows = collect_sorted(target.read().filter("value > 0"), "name", "value")
    assert changed_rows == [("7", 3), ("new 1", 1), ("new 2", 2), ("new 3", 3)]
    # The latest labelled commit is retained; otherwise, replaying its micro-batch would append the rows again.
    assert [Path(folder).name[:15] for folder in target.unused_folders()] == [
        "commit=00000002",
        "commit=00000003",
    ]


def test_deleting_unused_commits_does_not_duplicate_compacted_rows(table, rows):
    target = table(partition_by="year")
    target.append(rows((1, "a", 1), (2, "keeps this commit in use", 1)))
    for names in ("bc", "de"):
        for name in names:
            target.append(rows((1, name, 1)))
        target.compact(max_pieces=2)
    before = collect_sorted(target.read())
    for folder in target.unused_folders():
        shutil.rmtree(folder)
    assert collect_sorted(target.read()) == before and len(before) == 6


def test_conflicting_concurrent_write_fails_and_can_be_retried(table, rows):
    slow_writer, fast_writer = table(), table()
    assert collect_sorted(slow_writer.read()) == []
    fast_writer.append(rows((1, "faster", 1)))
    with pytest.raises(ConcurrentWriteError):
        slow_writer.append(rows((1, "slower", 1)))
    assert collect_sorted(slow_writer.read()) == [(1, "faster", 1)]
    slow_writer.append(rows((1, "slower", 2)))
    assert collect_sorted(table().read()) == [(1, "faster", 1), (1, "slower", 2)]


def test_old_manifests_are_not_listed_or_read(spark, table, rows, monkeypatch):
    table().append(rows((1, "a", 1)))
    manifest_dir = Path(table().path, "_manifests")
    for commit_number in range(2, 3001):
        (manifest_dir / str(commit_number)).write_text("never read")
        if commit_number < 70:
            assert find_last_file_number(spark, str(manifest_dir)) == commit_number
    (manifest_dir / "3001").write_text(
        (manifest_dir / "1").read_text().replace('"number": 1', '"number": 3001')
    )
    monkeypatch.delattr(tables, "find_paths")
    target = table()
    target.append(rows((1, "b", 2)))
    target.compact(max_pieces=1)
    assert collect_sorted(target.read()) == [(1, "a", 1), (1, "b", 2)]


def test_read_after_small_upsert_uses_broadcast_anti_join(spark, table, rows, capsys):
    target = table(key=("name",))
    target.append(
        spark.range(1000).selectExpr(
            "1 AS year", "nullif(string(id), '0') AS name", "0 AS value"
        )
    )
    target.append(rows((1, "7", 1), (1, None, 1)))
    snapshot = read_published(spark, target.path)
    assert snapshot.selectExpr("count(*)", "sum(value)").first() == (1000, 2)
    snapshot.explain()
    assert re.search(r"BroadcastHashJoin .*LeftAnti", capsys.readouterr().out)
