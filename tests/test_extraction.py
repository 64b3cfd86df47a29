from __future__ import annotations

import uuid
from datetime import date

import pytest

from barloom.operators.periods import compute_period_extents
from barloom.operators.requests import build_work_items
from barloom.plans.extract import extract_history, extract_tickers
from barloom.plans.transform import transform_requested_batches
from barloom.sources.tables import read_published
from tests.builders import NOON, write_input_tables, day, make_df, collect_sorted


def quotes(symbol: str, days: list[date], first_id: int = 0) -> list[tuple]:
    return [
        (first_id + i, symbol, trade_date, 1.0, 1.0, 1.0, 1.0, 10, None)
        for i, trade_date in enumerate(days)
    ]


def test_work_items_keep_first_occurrence_of_duplicate_tickers(spark):
    items = build_work_items(
        make_df(spark, "load_requests", [(1, NOON, " b,,A\t,b,a, ", "2w", "mine")] * 2)
    )
    assert collect_sorted(
        items, "list_position", "ticker", "period_code", "batch_id"
    ) == [
        (1, "b", "1mo", "mine"),
        (2, "A", "1mo", "mine"),
        (3, "a", "1mo", "mine"),
    ]


def test_generates_one_unique_batch_id_per_request_and_run(spark):
    requests = make_df(
        spark,
        "load_requests",
        [(1, NOON, "A,B", None, None), (2, NOON, "A,B", None, "")],
    )
    runs = [
        set(collect_sorted(build_work_items(requests), "request_id", "batch_id"))
        for _ in range(2)
    ]
    assert [len(run) for run in runs] == [2, 2]
    assert len({uuid.UUID(batch_id) for run in runs for _, batch_id in run}) == 4


def test_one_month_lookback_is_clamped_to_month_end(spark):
    days = [date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 31), date(2024, 3, 31)]
    extents = compute_period_extents(
        make_df(spark, "vendor_history", quotes("A", days) * 2)
    ).filter("period_code LIKE '1%'")
    assert collect_sorted(extents, "period_code", "first_date", "days", "quotes") == [
        ("1d", days[2], 1, 2),
        ("1mo", days[1], 2, 3),
        ("1y", days[0], 3, 4),
    ]


def test_extract_tickers_writes_records_and_errors(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "in",
        vendor_history=quotes("AA", [day(i) for i in range(8)])
        + quotes("BB", [day(0)], 100),
        vendor_profiles=[
            {"snapshot_id": 1, "symbol": "AA", "fetched_at": NOON, "sector": "Tools"}
        ],
    )
    extracted_df = extract_tickers(
        spark, data_dir, "aa, O'NO", "5d", "batch-1", str(tmp_path / "out")
    )
    expected = [(i, "aa", "batch-1", "Tools") for i in range(3, 8)]
    assert (
        collect_sorted(extracted_df, "quote_id", "ticker", "batch_id", "sector")
        == expected
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "out/errors")), "error_text"
    ) == [("No data found for ticker 'O'NO'. It may be invalid or delisted.",)]


def test_extract_history_requires_supported_period(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, vendor_history=quotes("AA", [day(0), day(1)])
    )
    assert collect_sorted(
        extract_history(spark, data_dir, "1d"), "bar_date", "dividend"
    ) == [("2024-01-02", 0.0)]
    with pytest.raises(ValueError, match="period"):
        extract_history(spark, data_dir, "2w")


def test_one_day_request_materializes_only_latest_month_of_quotes(
    spark, tmp_path, stored_frames
):
    history = quotes("AA", [day(offset) for offset in range(100)]) + quotes(
        "BB", [day(0), day(40)], 100
    )
    assert (
        extract_tickers(
            spark, write_input_tables(tmp_path, vendor_history=history), "aa,bb", "1d"
        ).count()
        == 2
    )
    (materialized_df,) = [
        df for df in stored_frames if {"trade_date", "close_price"} <= set(df.columns)
    ]
    assert collect_sorted(materialized_df, "symbol", "trade_date") == [
        *(("AA", day(n)) for n in range(91, 100)),
        ("BB", day(40)),
    ]


def test_transform_records_an_outcome_for_every_request(spark, tmp_path):
    ticker_lists = ["aa,none", " , ", "none", "x.y,none"]
    data_dir = write_input_tables(
        tmp_path / "in",
        vendor_history=quotes("AA", [day(0), day(1)]) + quotes("X.Y", [day(0)], 5),
        load_requests=[
            (request_id, NOON, tickers, "1mo", "mine")
            for request_id, tickers in enumerate(ticker_lists)
        ],
    )
    transform_requested_batches(spark, data_dir, str(tmp_path))
    assert (
        collect_sorted(
            read_published(spark, f"{tmp_path}/enriched"), "request_id", "batch_id"
        )
        == [(0, "mine")] * 2
    )
    assert collect_sorted(read_published(spark, f"{tmp_path}/outcomes")) == [
        (0, 2, 1, 2, None),
        (1, 0, 0, 0, "tickers_required"),
        (2, 1, 1, 0, "no_data"),
        (3, 2, 1, 0, "no_valid_records"),
    ]
