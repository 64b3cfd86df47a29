from __future__ import annotations

from collections import Counter
from random import Random
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from barloom.errors import NoSharedFolderError
from barloom.operators.risk import with_drawdown
from barloom.scaling import hot_keys
from barloom.scaling.components import connected_components
from barloom.scaling.concurrency import run_concurrently
from barloom.scaling.hot_keys import find_hot_keys
from barloom.scaling.joins import fan_out_join, fits_broadcast, lookup_join
from barloom.scaling.numbering import number_rows, top_per_key
from barloom.scaling.scratch import get_scratch_root
from barloom.scaling.series import LENGTH, MAX, POSITION, SUM, apply_per_series
from tests.builders import bar, make_feed, make_df, collect_sorted


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        df.selectExpr("spark_partition_id() AS task").toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def wide(strained):
    """Return a `strained` session with AQE partition coalescing disabled so that skew can be measured."""
    session = strained(50)
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("task_rows", [3, 100, 10_000])
def test_series_results_are_independent_of_partitioning(strained, task_rows):
    rng = np.random.default_rng(0)
    keys = ["hot"] * 400 + ["warm"] * 120 + ["cold"] * 3 + ["single"]
    pdf = pd.DataFrame({"key": keys, "time": rng.integers(0, 3, len(keys))})
    pdf["x"] = rng.normal(1, 0.05, len(keys))
    pdf["id"] = rng.permutation(len(keys))

    def compute_metrics(series):
        steps = {"step": f"x - lag(x) OVER {series.window()}"}, {
            "drift": f"sum(step) OVER {series.window(20)}"
        }
        cumulative = (
            series.running("total", SUM, "x")
            .running("highest", MAX, "x")
            .compounded("growth", "x", "peak")
        )
        return (
            cumulative.rolling(20, *steps)
            .with_totals(mean="avg(x)")
            .with_quantile("low", "x", 0.05)
            .rows
        )

    df = strained(task_rows).createDataFrame(pdf)
    sort_columns = ["key", "time", "id"]
    actual = (
        apply_per_series(df, ["key"], ["time", "id"], compute_metrics)
        .toPandas()
        .sort_values(sort_columns)
    )
    pdf = pdf.sort_values(sort_columns)
    x = pdf.groupby("key")["x"]
    expected = {
        POSITION: x.cumcount() + 1,
        LENGTH: x.transform("size"),
        "drift": x.transform(lambda values: values.diff().rolling(20, 1).sum()),
        "total": x.cumsum(),
        "highest": x.cummax(),
        "growth": x.cumprod(),
        "peak": x.cumprod().groupby(pdf["key"]).cummax(),
        "mean": x.transform("mean"),
        "low": x.transform("quantile", 0.05),
    }
    for name, values in expected.items():
        np.testing.assert_allclose(
            actual[name], values, rtol=1e-12, atol=1e-12, err_msg=name
        )


@pytest.mark.parametrize("falls, rises, final", [(100, 100, 1e200), (200, 100, 1)])
@pytest.mark.parametrize("task_rows", [1600, 10_000])
def test_compounding_handles_intermediate_overflow_and_underflow(
    strained, task_rows, falls, rises, final
):
    prices = [(1.0, 100.0)] * falls + [(10_000.0, 1.0)] * rises + [(1.0, 1.0)] * 1500
    feed = make_feed(
        strained(task_rows),
        [bar("A", offset, *pair) for offset, pair in enumerate(prices)],
    )
    result = feed.per_ticker(
        ["daily_return"], lambda series: with_drawdown(series).rows
    )
    growth = [
        value for _, value in collect_sorted(result, "record_id", "cumulative_return")
    ]
    assert None not in growth and growth[-1500:] == pytest.approx(
        [final] * 1500, rel=1e-9
    )


def test_all_hot_keys_are_split_when_broadcast_limit_is_exceeded(wide, monkeypatch):
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_KEYS", 3)
    df = wide.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 10 ELSE id + 10 END AS key", "id"
    )
    hot = find_hot_keys(df, ["key"])
    regular_df, hot_df = hot.separate(df)
    assert hot.joined_up_to and (regular_df.count(), hot_df.count()) == (1000, 2000)
    lookup_df = wide.range(-1, 100).selectExpr("id AS key", "-id AS value")
    assert collect_sorted(lookup_join(df, lookup_df, ["key"])) == collect_sorted(
        df.join(lookup_df, "key", "left")
    )


def test_rows_per_task_are_capped_for_very_large_inputs(spark):
    key_counts = spark.range(50_000).selectExpr("id AS key", "80000000L AS _rows")
    hot = hot_keys.select_hot_keys(key_counts)
    assert (hot.task_rows, hot.table.count()) == (2_000_000, 50_000)


def test_large_top_n_applies_partial_limit_before_shuffle(wide, capsys):
    top_per_key(
        wide.range(20_000).selectExpr("id % 2 AS key", "id"),
        ["key"],
        "id",
        5000,
        "place",
    ).explain()
    assert "row_number(), 5000, Partial" in capsys.readouterr().out


def test_rows_with_same_key_and_time_are_spread_across_partitions(wide):
    df = wide.range(3000).selectExpr(
        "IF(id % 2 = 0, -1, id % 200) AS key", "0 AS time", "id"
    )

    def with_previous_id(series):
        return series.rolling(
            1, {"previous": f"lag(id, 1, 0) OVER {series.window()}"}
        ).rows.where("previous >= 0")

    assert (
        largest_task_share(
            apply_per_series(df, ["key"], ["time", "id"], with_previous_id)
        )
        < 0.15
    )


def test_only_large_skewed_keys_are_hot_by_default(spark):
    assert not find_hot_keys(spark.range(30_000).selectExpr("0 AS key"), ["key"])
    assert not find_hot_keys(spark.range(600_000).selectExpr("id % 10 AS key"), ["key"])
    hot = find_hot_keys(
        spark.range(600_000).selectExpr("IF(id % 3 = 0, -1, id % 100) AS key"), ["key"]
    )
    assert collect_sorted(hot.table) == [(-1, 200_000)] and hot.tasks == 4


def test_broadcast_check_counts_bytes_not_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64KB")
    assert fits_broadcast(session.range(100).selectExpr("id", "'short' AS text"))
    for wide_value in (
        "repeat('x', 1000)",
        "struct(repeat('x', 1000) AS text)",
        "sequence(1, 200)",
    ):
        assert not fits_broadcast(
            session.range(100).selectExpr(f"{wide_value} AS wide")
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(wide, how):
    df = wide.range(2000).selectExpr(
        "CASE id % 4 WHEN 0 THEN id % 300 WHEN 1 THEN NULL ELSE 8 END AS key", "id"
    )
    lookup_df = wide.range(0, 300, 8).selectExpr("id AS key", "-id AS value")
    joined = lookup_join(df, lookup_df, ["key"], how)
    assert collect_sorted(joined) == collect_sorted(df.join(lookup_df, "key", how))
    assert largest_task_share(joined) < 0.35


def test_salted_lookup_spreads_duplicate_rows_across_partitions(wide):
    duplicates_df = wide.range(0, 3000, numPartitions=32).selectExpr(
        "IF(id < 0, id, 8) AS key"
    )
    joined = lookup_join(
        duplicates_df, wide.range(20).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    assert collect_sorted(joined) == [(8, -8)] * 3000
    assert largest_task_share(joined) < 0.25


def test_salted_lookup_preserves_column_pruning(wide, tmp_path, capsys):
    wide.range(500).selectExpr(
        "id", "id % 2 AS key", "'long' AS summary"
    ).write.parquet(str(tmp_path / "rows"))
    df = wide.read.parquet(str(tmp_path / "rows"))
    lookup_join(df, wide.range(1).selectExpr("id AS key"), ["key"], "left_semi").select(
        "id"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "_left_tile" in plan and "ReadSchema: struct<id:bigint,key:bigint>" in plan


def test_fan_out_join_handles_skew_on_either_side(wide):
    left = make_df(
        wide,
        "key int, a int",
        [(key, i) for key, size in enumerate([60, 1, 400, 2, 5]) for i in range(size)],
    )
    right = make_df(
        wide,
        "key int, b int",
        [(key, i) for key, size in enumerate([60, 400, 1, 2]) for i in range(size)],
    )
    joined = fan_out_join(left, right, ["key"])
    assert collect_sorted(joined) == collect_sorted(left.join(right, "key"))
    assert largest_task_share(joined) < 0.15


def test_rows_are_numbered_consecutively_across_uneven_partitions(spark):
    numbered, count = number_rows(
        spark.range(0, 1000, numPartitions=9).where("id % 7 = 0 AND id > 300"),
        "key",
        2**40,
    )
    assert count == 100
    assert collect_sorted(numbered, "key") == [(2**40 + i,) for i in range(100)]


def test_connected_components_of_chain_star_and_pair_graphs(spark):
    chain = Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (2000, 2001),
        (2001, 2000),
        (5, 5),
    ]
    nodes_by_component: dict[int, list[int]] = {}
    for node, component in collect_sorted(
        connected_components(make_df(spark, "a int, b int", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(300)),
        list(range(1000, 1200)),
        [2000, 2001],
    ]


def test_scratch_root_never_falls_back_to_local_directory_on_cluster():
    def make_stub_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_scratch_root(make_stub_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(NoSharedFolderError):
        get_scratch_root(make_stub_session({}))


def test_other_concurrent_steps_finish_when_one_fails(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )
    assert finished == [3]
