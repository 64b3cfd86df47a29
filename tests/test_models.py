"""Validate estimates and models against brute-force results, synthetic signals and holdout data."""

from __future__ import annotations

import math
from itertools import combinations, product
from string import ascii_uppercase

import numpy as np
import pandas as pd
import pytest

from barloom.definitions import get_sql_definition
from barloom.models import anomalies, clusters, forecasts, peers, robust_trend, sectors
from barloom.operators.risk import RISK_COLUMNS
from barloom.plans import market, metrics, models, star
from barloom.plans.readers import read_feed
from barloom.scaling.scratch import checkpoint
from tests.builders import bar, bars, day, make_feed, collect_sorted
from tests.comparison import run_sql

TICKER_NAMES = ["".join(letters) for letters in product(ascii_uppercase, repeat=3)]


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


def run_definition(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(get_sql_definition(name), data_dir).to_pandas()


def make_candles(spark, returns: np.ndarray, labels: list | None = None):
    """Build daily candles from a matrix of percent returns with one row per ticker."""
    tickers, days = np.indices(returns.shape).reshape(2, -1)
    closes = 100 + returns.ravel()
    candles_pdf = pd.DataFrame(
        {
            "ticker": [TICKER_NAMES[i] for i in tickers],
            "trade_day": [day(int(offset)) for offset in days],
            "daily_return": returns.ravel().round(4),
            "close_price": closes,
            "high_price": np.maximum(closes, 100),
            "low_price": np.minimum(closes, 100),
            "sector": [labels[i] if labels else "" for i in tickers],
        }
    )
    return spark.createDataFrame(candles_pdf.dropna(subset="daily_return"))


def assert_rank_error(
    values: pd.Series, estimate: float, probability: float, rank_error: float
) -> None:
    sorted_values, n = np.sort(values), len(values)
    min_rank = math.floor((probability - rank_error) * n)
    max_rank = math.ceil((probability + rank_error) * n) + 1
    assert (
        sorted_values[min(max(min_rank, 1), n) - 1]
        <= estimate
        <= sorted_values[min(max_rank, n) - 1]
    )


def test_approx_value_at_risk_is_within_rank_error(spark, sample):
    returns = run_definition("feed_batch", sample).groupby("ticker")["daily_return"]
    estimates = collect_sorted(metrics.approx_value_at_risk(spark, sample))
    assert {row[:2] for row in estimates} == {
        (ticker, n) for ticker, n in returns.size().items() if n >= 5
    }
    for ticker, _, var_95, var_99 in estimates:
        assert_rank_error(returns.get_group(ticker) / 100, var_95, 0.05, 0.001)
        assert_rank_error(returns.get_group(ticker) / 100, var_99, 0.01, 0.001)


def test_approx_return_quantiles_are_within_rank_error(spark, sample):
    feed = run_definition("feed_batch", sample).query("sector not in ('', 'Unknown')")
    returns = feed.groupby(["sector", feed["bar_time"].dt.strftime("%Y-%m-01")])[
        "daily_return"
    ]
    estimates = collect_sorted(market.approx_return_quantiles(spark, sample))
    assert {
        (sector, str(month)): n for sector, month, n, *_ in estimates
    } == returns.size().to_dict()
    for sector, month, _, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for estimate, probability in zip(quantiles, [0.05, 0.25, 0.5, 0.75, 0.95]):
            assert_rank_error(
                returns.get_group((sector, str(month))), estimate, probability, 0.01
            )


def test_approx_coverage_is_close_to_exact_counts(spark, sample):
    exact = (
        run_definition("exact_warehouse_coverage", sample)
        .set_index("span")
        .sort_index()
    )
    estimated = (
        star.approx_warehouse_coverage(spark, sample)
        .toPandas()
        .set_index("span")
        .sort_index()
    )
    assert estimated["facts"].equals(exact["facts"])
    assert ((estimated - exact).abs() <= np.maximum(0.05 * exact, 2)).all(axis=None)


def assert_peer_accuracy(actual: pd.DataFrame, series: pd.DataFrame) -> None:
    corr_matrix = np.corrcoef(series)
    np.fill_diagonal(corr_matrix, -np.inf)
    expected = corr_matrix[
        series.index.get_indexer(actual["ticker"]),
        series.index.get_indexer(actual["peer"]),
    ]
    np.testing.assert_allclose(actual["correlation"], expected, atol=1e-12)
    by_ticker = actual.groupby("ticker")
    assert by_ticker["peer"].nunique().to_dict() == dict.fromkeys(series.index, 5)
    corr_gap = (
        np.sort(corr_matrix)[:, -5:].mean(axis=1)
        - by_ticker["correlation"].mean()[series.index]
    )
    assert (corr_gap <= 0.1).mean() >= 0.95


def test_nearest_peers_are_accurate_on_sample_data(spark, sample):
    candles = run_definition("daily_candles", sample)
    window = candles.pivot(
        index="ticker", columns="trade_day", values="daily_return"
    ).iloc[:, -30:]
    series = window[window.count(axis=1) >= 25].fillna(0)
    assert_peer_accuracy(
        models.approx_nearest_peers(spark, sample).toPandas(),
        series[series.nunique(axis=1) > 1],
    )


def test_nearest_peers_are_accurate_on_noise_with_duplicate_series(spark):
    returns = np.random.default_rng(0).normal(size=(3000, 30)).round(4)
    returns[:1000] = returns[0]
    actual = peers.find_nearest_peers(make_candles(spark, returns), 5).toPandas()
    assert_peer_accuracy(actual, pd.DataFrame(returns, TICKER_NAMES[:3000]))


def test_nearest_peers_returns_all_pairs_when_few_tickers_are_eligible(spark):
    returns = np.random.default_rng(0).normal(size=(5, 30))
    returns[3], returns[4, :6] = 1.5, np.nan
    actual = collect_sorted(
        peers.find_nearest_peers(make_candles(spark, returns), 5), "ticker", "peer"
    )
    assert actual == [
        (ticker, peer)
        for ticker in TICKER_NAMES[:3]
        for peer in TICKER_NAMES[:3]
        if ticker != peer
    ]


def test_robust_trend_matches_brute_force_minimum_error(spark):
    rng = np.random.default_rng(0)
    returns = (
        rng.integers(-3, 4, size=(40, 25))
        + np.arange(25) * rng.normal(size=(40, 1)).round()
    )
    returns[0], returns[1, 3], returns[2, 3:], returns[3, 2:], returns[4, 2:-2] = (
        0,
        1e8,
        np.nan,
        np.nan,
        np.nan,
    )
    trends_df = robust_trend.fit_robust_trends(make_candles(spark, returns))
    fitted = collect_sorted(
        trends_df, "ticker", "start_value", "slope_per_day", "mean_abs_error"
    )
    assert len(fitted) == 39
    for ticker, intercept, slope, mae in fitted:
        closes = 100 + returns[TICKER_NAMES.index(ticker)]
        x = np.flatnonzero(~np.isnan(closes))
        y = closes[x]
        candidates = (
            (y[i] + (y[j] - y[i]) / (x[j] - x[i]) * (x - x[i]))
            for i, j in combinations(range(len(x)), 2)
        )
        assert mae == pytest.approx(np.abs(y - intercept - slope * x).mean(), abs=1e-9)
        assert (
            mae <= min(np.abs(y - line).mean() for line in candidates) + 1e-6 * y.mean()
        )


def make_autocorrelated_returns() -> np.ndarray:
    """Generate positively autocorrelated AR(1) returns with a different volatility per ticker."""
    rng = np.random.default_rng(0)
    returns = rng.normal(size=(60, 120)) * rng.uniform(0.5, 3, size=(60, 1))
    for offset in range(1, 120):
        returns[:, offset] += 0.3 * returns[:, offset - 1]
    returns[0], returns[1, 20] = 0, 1e9
    return returns


def test_direction_model_learns_without_lookahead_bias(spark):
    returns = make_autocorrelated_returns()
    fitted = forecasts.forecast_direction(make_candles(spark, returns), day(70))
    assert fitted.quality["training_examples"] == 60 * 63
    assert fitted.quality["auc"] > max(
        0.58, fitted.quality["auc_of_last_return"] - 0.02
    )
    scored = collect_sorted(fitted.rows)
    assert [row[:3] for row in scored] == [
        (TICKER_NAMES[i], day(offset), round(returns[i, offset + 1], 4) >= 0)
        for i in range(60)
        for offset in range(70, 119)
    ]

    returns[:, 91:] *= -2
    rescored = collect_sorted(
        forecasts.forecast_direction(make_candles(spark, returns), day(70)).rows
    )
    before, after = (
        [row[3] for row in rows if row[1] <= day(90)] for rows in (scored, rescored)
    )
    np.testing.assert_allclose(before, after, atol=1e-10)


def test_volatility_forecast_beats_recent_volatility_baseline(spark):
    returns = make_autocorrelated_returns()
    actual = forecasts.forecast_volatility(
        make_candles(spark, returns), day(70)
    ).rows.toPandas()
    actual = actual.sort_values(["ticker", "trade_day"])
    rolling_std = np.lib.stride_tricks.sliding_window_view(
        returns.round(4) / 100, 7, axis=1
    ).std(axis=2, ddof=1)
    np.testing.assert_allclose(
        actual["recent_volatility"], rolling_std[:, 64:107].ravel(), atol=1e-12
    )
    np.testing.assert_allclose(
        actual["next_volatility"], rolling_std[:, 71:].ravel(), atol=1e-12
    )
    mae = (
        actual[["forecast", "recent_volatility"]]
        .sub(actual["next_volatility"], axis=0)
        .abs()
        .mean()
    )
    assert (
        actual["forecast"].between(0, 1).all()
        and mae["forecast"] < 0.9 * mae["recent_volatility"]
    )


def test_models_match_or_beat_naive_baselines_on_sample_data(spark, sample):
    candles = checkpoint(read_feed(spark, sample).candles())
    direction = forecasts.forecast_direction(candles).quality
    assert direction["auc"] > max(0.55, direction["auc_of_last_return"] - 0.02)
    volatility = forecasts.forecast_volatility(candles).quality
    assert volatility["mean_absolute_error"] < volatility["error_of_recent_volatility"]
    inferred = sectors.infer_sectors(candles)
    majority_class_share = (
        inferred.rows.toPandas()["known_sector"].value_counts(normalize=True).max()
    )
    assert inferred.quality["accuracy"] > majority_class_share


def test_forecasts_fall_back_without_training_data(spark):
    candles = make_candles(spark, make_autocorrelated_returns()[:3, :20])
    assert set(
        collect_sorted(
            forecasts.forecast_direction(candles, day(0)).rows, "probability_up"
        )
    ) == {(0.5,)}
    assert (
        forecasts.forecast_volatility(candles, day(0))
        .rows.where("forecast BETWEEN 0 AND 1")
        .count()
        == 21
    )


def test_clusters_converge_to_local_optimum(spark, sample):
    risks = (
        run_definition("risk_metrics", sample)
        .dropna()
        .set_index("ticker")[RISK_COLUMNS]
    )
    actual = models.risk_clusters(spark, sample).toPandas().set_index("ticker")
    assert sorted(actual.index) == sorted(risks.index) and set(
        actual["cluster_no"]
    ) == set(range(5))
    points = ((risks - risks.mean()) / risks.std(ddof=0)).loc[actual.index]
    centroids = points.groupby(actual["cluster_no"]).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(
        actual["distance"],
        distances[np.arange(len(actual)), actual["cluster_no"]],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == actual["cluster_no"]).mean() >= 0.98


@pytest.mark.parametrize(
    "values",
    [[1.0] * 9, [1.0] * 9 + [2.0, 3.0], [0.0] * 500 + [0.0001, 0.0002, 0.0003, 1e6]],
)
def test_cluster_count_matches_distinct_risk_profiles(spark, values):
    risks = pd.DataFrame(
        {
            "ticker": TICKER_NAMES[: len(values)],
            **dict.fromkeys(RISK_COLUMNS, 0.1),
            "sharpe_ratio": values,
        }
    )
    actual = clusters.cluster_by_risk(spark.createDataFrame(risks), 5).rows.toPandas()
    assert (
        set(actual["cluster_no"]) == set(range(len(set(values))))
        and actual["distance"].max() < 1e-9
    )


def test_sector_inference_does_not_leak_own_label(spark):
    rng = np.random.default_rng(0)
    sector_ids = [i % 3 for i in range(60)]
    returns = (
        rng.normal(size=(60, 80))
        + rng.normal(size=80)
        + 0.8 * rng.normal(size=(3, 80))[sector_ids]
    )
    labels = [
        None,
        "Unknown",
        "",
        *(f"sector {sector_id}" for sector_id in sector_ids[3:]),
    ]
    fitted = sectors.infer_sectors(make_candles(spark, returns, labels))
    expected = [
        (TICKER_NAMES[i], labels[i] if i == 3 else None, f"sector {sector_ids[i]}")
        for i in range(4)
    ]
    assert collect_sorted(fitted.rows)[:4] == expected
    assert fitted.quality["held_out_tickers"] == 57 and fitted.quality["accuracy"] > 0.9

    labels[3] = "all alone"
    relabelled = sectors.infer_sectors(make_candles(spark, returns, labels))
    assert collect_sorted(relabelled.rows)[3] == (
        TICKER_NAMES[3],
        "all alone",
        "sector 0",
    )


def test_tiled_sector_inference_matches_untiled(spark):
    rng = np.random.default_rng(1)
    sector_ids = np.arange(90) % 30
    returns = rng.normal(size=(90, 80)) + rng.normal(size=(30, 80))[sector_ids]
    returns[rng.random(returns.shape) < 0.2] = np.nan
    candles = make_candles(
        spark,
        returns,
        [None, "all alone", *(f"sector {sector_id}" for sector_id in sector_ids[2:])],
    )
    untiled, tiled = (
        sectors.infer_sectors(candles, tile_size) for tile_size in (512, 12)
    )
    assert (
        collect_sorted(tiled.rows) == collect_sorted(untiled.rows)
        and tiled.quality["accuracy"] > 0.9
    )


def test_sector_is_inferred_for_ticker_without_overlapping_days(spark):
    returns = np.random.default_rng(0).normal(size=(2, 60))
    returns[0, 30:], returns[1, :30] = np.nan, np.nan
    inferred = sectors.infer_sectors(make_candles(spark, returns, ["Tools", None])).rows
    assert collect_sorted(inferred) == [
        (TICKER_NAMES[0], "Tools", None),
        (TICKER_NAMES[1], None, "Tools"),
    ]


def test_only_injected_anomalies_trigger_alerts(spark):
    records = bars(
        "AA", (10 + np.random.default_rng(0).normal(0, 0.1, 300)).round(2), volume=5000
    )
    records[100] = bar("AA", 100, high_price=30.0, volume=5000)
    records[200] = bar("AA", 200, volume=5_000_000)
    records[299] = bar("AA", 299, 1000.0, 1000.0, volume=5000)
    records += bars("FLAT", [10] * 30 + [10.01]) + bars("NEW", [10.1, 99], volume=5000)
    scores = anomalies.score_anomalies(make_feed(spark, records), 8)
    alerts = collect_sorted(
        scores.where("is_alert AND ticker <> 'NEW'"), "record_id", "cause"
    )
    assert alerts == [(101, "range"), (201, "volume"), (300, "gap")]
    # A ticker with too little history for its own baseline is scored against the market baseline.
    assert collect_sorted(scores.where("ticker = 'NEW'"), "record_id", "is_alert") == [
        (332, False),
        (333, True),
    ]
    assert scores.where("anomaly_score IS NULL").isEmpty()


def test_duplicates_date_gaps_and_post_spike_bars_do_not_trigger_alerts(spark):
    closes = (
        100 * np.exp(np.random.default_rng(0).normal(0.002, 0.01, 900).cumsum())
    ).round(2)
    records = {
        n: bar("AA", n, closes[n], closes[n - 1])
        for n in [*range(1, 300), *range(600, 900)]
    }
    records[50] = bar("AA", 50, closes[50] * 10, closes[49] * 10)
    scores = anomalies.score_anomalies(
        make_feed(spark, [*records.values(), *list(records.values())[::20]]), 8
    )
    assert closes[600] > 1.3 * closes[299]
    assert collect_sorted(scores.where("is_alert"), "record_id", "cause") == [
        (50, "gap")
    ]
