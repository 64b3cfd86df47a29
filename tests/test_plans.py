"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from barloom.catalog import get_all_jobs
from barloom.operators.feed import Feed
from barloom.operators.market import compute_market_breadth
from barloom.operators.requests import create_request
from barloom.plans.readers import read_requested_history
from barloom.session import configure_session
from tests.builders import collect_sorted


@pytest.fixture
def plan_of(spark, data_root, capsys, stored_frames):
    """Return a function that checks and returns a job's plan. Plans of materialized intermediates are checked too."""

    def explain(job: str) -> str:
        get_all_jobs()[job](spark, str(data_root / "sf0.001")).explain("formatted")
        plan = capsys.readouterr().out
        for df in stored_frames:
            df.explain()
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", plan + capsys.readouterr().out
        )
        return plan

    return explain


@pytest.mark.parametrize(
    "job, shuffles",
    [
        ("basic_metrics", 0),
        ("sector_analysis", 0),
        ("trend_line", 0),
        ("fact_key_integrity", 0),
        ("facts_point_in_time", 0),
        ("transform_with_config", 1),
        ("smoothed_indicators", 1),
        ("rsi_episodes", 1),
        ("weekly_monthly_candles", 1),
        ("var_backtest", 1),
        ("crossover_backtest", 1),
    ],
)
def test_large_table_shuffle_count(plan_of, job, shuffles):
    assert len(re.findall(r"^\(\d+\) Exchange", plan_of(job), re.MULTILINE)) == shuffles


def test_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("moving_averages")
    assert "sector" not in re.search("ReadSchema: .*", plan)[0]
    assert "GreaterThan(open_price,0.0)" in re.search("PushedFilters: .*", plan)[0]
    assert "stddev" not in plan


@pytest.mark.parametrize("job", ["latest_facts", "top_movers", "sector_heatmap"])
def test_top_n_applies_partial_limit_before_shuffle(plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job))


def test_short_symbol_list_is_pushed_down_to_scan(spark, data_root, capsys):
    read_requested_history(
        spark, str(data_root / "sf0.001"), create_request(spark, "aa, bb", "1mo")
    ).explain("formatted")
    assert re.search(
        r"PushedFilters: \[In\(symbol, \[AA,BB\]\)\]", capsys.readouterr().out
    )


def test_correlations_materialize_history_per_ticker_not_per_pair(
    plan_of, stored_frames
):
    plan_of("watchlist_correlations")
    (histories,) = [
        df
        for df in stored_frames
        if any(dtype.startswith("array") for _, dtype in df.dtypes)
    ]
    assert histories.count() == histories.select("ticker").distinct().count()


def test_hot_ticker_rows_are_materialized_once(strained, data_root, stored_frames):
    get_all_jobs()["risk_metrics"](strained(100), str(data_root / "sf0.001"))
    assert sum("daily_return" in df.columns for df in stored_frames) == 1


def test_large_feed_candles_use_more_partitions_than_session_default(spark, capsys):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "1")
    # Synthetic data: 3,000 tickers whose prices rise every day for 100 days.
    records = session.range(300_000).selectExpr(
        "id AS record_id",
        "translate(string(id DIV 100), '0123456789', 'ABCDEFGHIJ') AS ticker",
        "string(date_add(DATE '2024-01-01', int(id % 100))) AS bar_date",
        *(
            f"1D + id % 100 AS {price}_price"
            for price in ("open", "high", "low", "close")
        ),
        "1L AS volume",
        "'' AS sector",
        "1L AS market_cap",
    )
    candles = Feed(records).candles()
    partition_sizes = (
        candles.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(collect_sorted(partition_sizes, "count")) < (100_000,)

    breadth = compute_market_breadth(candles)
    breadth.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(ticker") == 1
    assert (
        collect_sorted(breadth, "tickers", "advancers", "new_highs")
        == [(3000, 0, 0)] + [(3000, 3000, 3000)] * 99
    )
