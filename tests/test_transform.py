from __future__ import annotations

import gzip
import json
import math

import numpy as np
import pandas as pd
import pytest

from barloom.config import TransformConfig
from barloom.errors import NoValidRecordsError
from barloom.operators.bar_metrics import BASIC_COLUMNS
from barloom.operators.indicators import INDICATOR_COLUMNS, apply_with_indicators
from barloom.operators.panels import with_trend
from barloom.operators.peer_groups import PEER_COLUMNS
from barloom.operators.risk import RISK_COLUMNS, with_drawdown
from barloom.operators.smoothing import smoothed_indicators
from barloom.operators.transform import transform_feed
from barloom.plans.transform import (
    transform_json_export,
    transform_records,
    transform_tickers,
)
from tests.builders import (
    NOON,
    bar,
    bars,
    write_input_tables,
    day,
    make_feed,
    with_record_ids,
    collect_sorted,
)

SERIES_LENGTHS = {
    "A": 1,
    "B": 4,
    "C": 5,
    "D": 6,
    "E": 7,
    "F": 13,
    "G": 14,
    "H": 29,
    "I": 30,
    "J": 80,
}


def random_closes(count: int) -> np.ndarray:
    return np.round(10 + np.random.default_rng(count).normal(0, 0.3, count), 2)


@pytest.fixture(scope="module")
def enriched(spark) -> dict[str, pd.DataFrame]:
    records = [
        record
        for ticker, length in SERIES_LENGTHS.items()
        for record in bars(ticker, random_closes(length))
    ]
    records += (
        bars("UP", range(11, 31))
        + bars("DOWN", range(30, 10, -1))
        + bars("FLAT", [10.1] * 20, volume=0)
    )
    pdf = (
        transform_feed(make_feed(spark, records[::-1]))
        .toPandas()
        .sort_values("bar_time")
    )
    return {ticker: group.reset_index() for ticker, group in pdf.groupby("ticker")}


def test_two_bars_match_hand_calculated_metrics(spark):
    company = {
        "sector": "Tools",
        "market_cap": 4 * 10**10,
        "trailing_pe": 14.25,
        "forward_pe": 16.0,
    }
    records = [
        bar(
            "ABC",
            0,
            31.0,
            30.0,
            high_price=33.0,
            low_price=28.0,
            volume=900,
            average_volume=3600,
            **company,
        ),
        bar(
            "ABC", 1, 39.0, 42.0, high_price=42.0, low_price=36.0, volume=70, **company
        ),
    ]
    result = transform_feed(make_feed(spark, records))
    assert collect_sorted(
        result,
        "record_id",
        *BASIC_COLUMNS,
        "sector_avg_return",
        "sector_relative_performance",
    ) == [
        (1, 3.3333, 5.0, 30.6667, 0.25, 27600.03, -1.75, "Large", -1.9048, 5.2381),
        (2, -7.1429, 6.0, 39.0, 1.0, 2730.0, -1.75, "Large", -1.9048, -5.2381),
    ]
    assert set(collect_sorted(result, *INDICATOR_COLUMNS, *RISK_COLUMNS)) == {
        (None,) * 15
    }


@pytest.mark.parametrize("ticker", SERIES_LENGTHS)
def test_metrics_require_minimum_history_length(enriched, ticker):
    length = SERIES_LENGTHS[ticker]
    non_null_counts = enriched[ticker].count()
    assert non_null_counts["ma_7"] == (length if length >= 7 else 0)
    assert (
        non_null_counts["volatility_7"]
        == non_null_counts["price_change_pct"]
        == (length - 1 if length >= 7 else 0)
    )
    assert non_null_counts["rsi_14"] == max(length - 13, 0)
    assert (
        non_null_counts["ma_30"]
        == non_null_counts["volatility_30"]
        == max(length - 29, 0)
    )
    assert set(non_null_counts[RISK_COLUMNS]) == {length if length >= 5 else 0}


def test_metrics_match_pandas(enriched):
    pdf = enriched["J"]
    close = pdf["close_price"]
    returns = pdf["daily_return"] / 100
    deltas = close.diff().fillna(0)
    growth = (1 + returns).cumprod()
    expected = {
        "ma_7": close.rolling(7, 1).mean(),
        "ma_30": close.rolling(30).mean(),
        "volatility_7": returns.rolling(7, 2).std(),
        "volatility_30": returns.rolling(30).std(),
        "price_change_pct": close.pct_change() * 100,
        "rsi_14": 100
        * deltas.clip(lower=0).rolling(14).sum()
        / deltas.abs().rolling(14).sum(),
        "max_drawdown": (growth / growth.cummax()).min() - 1,
        "sharpe_ratio": returns.mean() / returns.std() * math.sqrt(252),
        "value_at_risk_5": returns.quantile(0.05),
        "return_skewness": returns.skew(),
        "return_kurtosis": returns.kurt(),
    }
    for name, values in expected.items():
        np.testing.assert_allclose(
            pdf[name], values, rtol=0, atol=0.501e-4, err_msg=name
        )


def test_metrics_for_monotonic_and_constant_prices(enriched):
    assert set(enriched["UP"]["rsi_14"].dropna()) == {100.0}
    assert set(enriched["DOWN"]["rsi_14"].dropna()) == {0.0}
    flat_pdf = enriched["FLAT"]
    assert flat_pdf[["rsi_14", "volume_trend"]].isna().all(axis=None)
    assert (
        flat_pdf[
            ["volatility_7", "sharpe_ratio", "return_skewness", "return_kurtosis"]
        ][1:]
        == 0
    ).all(axis=None)


@pytest.mark.parametrize(
    "others, filled", [([], 0), ([bar("B", volume=-1)], 0), ([bar("B")], 7)]
)
def test_indicators_require_more_than_seven_valid_bars_in_batch(spark, others, filled):
    result = apply_with_indicators(
        make_feed(spark, bars("A", range(1, 8)) + others), lambda series: series.rows
    )
    assert result.where("ma_7 IS NOT NULL").count() == filled


def test_disabled_phases_produce_null_columns(spark):
    config = TransformConfig(
        technical_indicators=False, sector_analysis=False, risk_metrics=False
    )
    result = transform_feed(make_feed(spark, bars("A", random_closes(40))), config)
    assert set(
        collect_sorted(result, *INDICATOR_COLUMNS, *PEER_COLUMNS, *RISK_COLUMNS)
    ) == {(None,) * 20}


def test_window_lengths_are_validated():
    with pytest.raises(ValueError, match="rsi_period"):
        TransformConfig(rsi_period=0)


@pytest.mark.parametrize("split", [False, True])
def test_drawdown_after_total_loss_and_overflow(spark, strained, split):
    records = (
        bars("GONE", [20, 0.00001, 1e200, 1e200])
        + bars("HUGE", [1e200, 1e200, 5])
        + bars("NIL", [0.00001, 20])
    )
    feed = make_feed(strained(1) if split else spark, records)
    result = feed.per_ticker(
        ["daily_return"], lambda series: with_drawdown(series).rows
    )
    drawdowns = [
        drawdown for _, drawdown in collect_sorted(result, "record_id", "drawdown")
    ]
    assert drawdowns == [0.0, -1.0, -1.0, -1.0, 0.0, None, None, None, None]


@pytest.mark.parametrize("stretch, length", [(16, 300), (2048, 7000)])
def test_smoothed_indicators_match_recursive_ewm(spark, stretch, length):
    closes = pd.Series(random_closes(length))
    closes[5] = 1e12
    pdf = (
        smoothed_indicators(make_feed(spark, bars("A", closes)), stretch)
        .toPandas()
        .sort_values("record_id")
    )
    for span in (7, 30):
        np.testing.assert_allclose(
            pdf[f"ema_{span}"], closes.ewm(span=span, adjust=False).mean(), rtol=1e-12
        )

    def apply_wilder_smoothing(values: pd.Series) -> np.ndarray:
        return (
            pd.Series([values[:14].mean(), *values[14:]])
            .ewm(alpha=1 / 14, adjust=False)
            .mean()
            .to_numpy()
        )

    deltas = closes.diff().fillna(0)
    expected = [
        *[math.nan] * 13,
        *(
            100
            * apply_wilder_smoothing(deltas.clip(lower=0))
            / apply_wilder_smoothing(deltas.abs())
        ),
    ]
    np.testing.assert_allclose(pdf["smoothed_rsi"], expected, rtol=1e-11)


def test_feed_without_valid_records_raises_and_writes_report(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "in", raw_bars=with_record_ids([bar("123")])
    )
    with pytest.raises(NoValidRecordsError):
        transform_records(spark, data_dir, str(tmp_path / "out"), fail_if_empty=True)
    (path,) = (tmp_path / "out/reports").glob("*.json")
    report = json.loads(path.read_text())
    assert (report["records_processed"], report["records_cleaned"]) == (0, 1)
    assert report["error"] and report["config"]["rsi_period"] == 14


def test_export_is_strict_json_with_every_column(spark, tmp_path):
    sector = 'Café "quoted"\\\n '
    record = bar(
        sector=sector,
        industry="",
        trailing_pe=math.nan,
        forward_pe=1.234567,
        market_cap=2**63 - 1,
    )
    data_dir = write_input_tables(tmp_path / "in", raw_bars=with_record_ids([record]))
    result = transform_json_export(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted(result, "sector", "industry", "market_cap") == [
        (sector, "", 2**63 - 1)
    ]

    (line,) = [
        line
        for path in (tmp_path / "out/export").glob("*/part-*")
        for line in path.read_bytes().splitlines()
    ]
    exported = json.loads(line, parse_constant=pytest.fail)
    assert len(exported) == 47
    assert exported["bar_date"] == "2024-01-01T00:00:00Z"
    assert (exported["trailing_pe"], exported["forward_pe"], exported["ma_7"]) == (
        None,
        1.2346,
        None,
    )


def test_large_export_is_gzipped_and_matches_uncompressed_export(spark, tmp_path):
    records = [
        bar("A", n, 10.0 + n % 7, sector='Café "quoted"', industry="")
        for n in range(200)
    ]
    data_dir = write_input_tables(tmp_path / "in", raw_bars=with_record_ids(records))
    plain_df = transform_json_export(
        spark, data_dir, str(tmp_path / "plain"), plain_up_to=200
    )
    gzip_df = transform_json_export(
        spark, data_dir, str(tmp_path / "packed"), plain_up_to=199
    )
    assert collect_sorted(gzip_df) == collect_sorted(plain_df)

    def parse_export(content: bytes) -> dict[int, dict]:
        rows = [
            json.loads(line.decode("utf-8"), parse_constant=pytest.fail)
            for line in content.splitlines()
        ]
        return {
            row["record_id"]: row for row in rows if row.pop("transformation_timestamp")
        }

    plain_bytes = b"".join(
        path.read_bytes() for path in (tmp_path / "plain/export").glob("*/part-*.json")
    )
    gzip_bytes = b"".join(
        path.read_bytes()
        for path in (tmp_path / "packed/export").glob("*/part-*.json.gz")
    )
    assert len(parse_export(plain_bytes)) == 200
    assert parse_export(gzip.decompress(gzip_bytes)) == parse_export(plain_bytes)
    assert len(gzip_bytes) < len(plain_bytes) / 4


def test_extreme_values_do_not_produce_nan_or_infinity(spark):
    extreme_values = {
        "volume": 2**63 - 1,
        "average_volume": 1,
        "trailing_pe": 1e308,
        "forward_pe": -1e308,
    }
    prices = [1.7e308, 5e-324, 1e300, 0.0001, 1e16] * 4
    feed = make_feed(
        spark,
        [
            bar("A", n, price, prices[n - 2], **extreme_values)
            for n, price in enumerate(prices)
        ],
    )
    for result in (transform_feed(feed), with_trend(feed.bars)):
        rows = collect_sorted(result)
        assert len(rows) == len(prices)
        assert all(
            math.isfinite(value)
            for row in rows
            for value in row
            if isinstance(value, float)
        )


def test_requested_tickers_are_extracted_and_transformed_as_one_batch(spark, tmp_path):
    closes = {"AA": 11.0, "BB": 13.0, "CC": 19.0}
    quotes = [
        (symbol, day(n), 10.0, close, 10.0, close, 5)
        for symbol, close in closes.items()
        for n in range(9)
    ]
    data_dir = write_input_tables(
        tmp_path,
        vendor_history=[(quote_id, *quote) for quote_id, quote in enumerate(quotes)],
        vendor_profiles=[
            (n, symbol, NOON, "Made-up Ltd", "Saws", "Tools")
            for n, symbol in enumerate(closes)
        ],
    )
    result = transform_tickers(spark, data_dir, "aa, none,AA,bb", "5d")
    assert collect_sorted(
        result, "ticker", "sector", "sector_avg_return", "value_at_risk_5"
    ) == ([("AA", "Tools", 20.0, 0.1)] * 5 + [("BB", "Tools", 20.0, 0.3)] * 5)
    with pytest.raises(NoValidRecordsError):
        transform_tickers(spark, data_dir, "none")
