from __future__ import annotations

import math

import pytest

from barloom.errors import MissingTableError
from barloom.plans.feed import clean_bars, clean_rejects
from barloom.sources.inputs import FORMATS, read_table
from barloom.streaming.live_stats import stream_stats_panel
from barloom.warehouse.store import read_facts
from tests.builders import bar, make_df, with_record_ids, collect_sorted


@pytest.mark.parametrize("file_format", FORMATS)
def test_batch_and_streaming_reads_are_consistent_across_formats(
    spark, tmp_path, file_format
):
    edge_case_bar = bar(
        " aa\n",
        1,
        12.5,
        sector='Médecine, "fine"',
        trailing_pe=math.inf,
        market_cap=2**62 + 1,
    )
    records = make_df(
        spark,
        "raw_bars",
        with_record_ids([bar("AA"), edge_case_bar, bar(None, volume=None)]),
    )
    records.write.save(
        str(tmp_path / f"raw_bars.{file_format}"), file_format, **FORMATS[file_format]
    )
    assert collect_sorted(
        read_table(spark, str(tmp_path), "raw_bars")
    ) == collect_sorted(records)
    assert collect_sorted(
        stream_stats_panel(spark, str(tmp_path)), "ticker", "last_close", "data_points"
    ) == [("AA", 12.5, 2)]


def test_malformed_value_rejects_only_affected_record(spark, tmp_path):
    # The second record's close price is intentionally malformed.
    fields = '"ticker": "A", "bar_date": "2024-01-01", "open_price": 1, "high_price": 1, "low_price": 1, "volume": 1'
    lines = [
        f'{{"record_id": {n}, "close_price": {close}, {fields}}}'
        for n, close in enumerate(["1", '"n/a"'])
    ]
    (tmp_path / "raw_bars.json").write_text("\n".join(lines))
    assert collect_sorted(clean_bars(spark, str(tmp_path)), "record_id") == [(0,)]
    assert collect_sorted(
        clean_rejects(spark, str(tmp_path)), "record_id", "reason"
    ) == [(1, "missing_field")]


def test_facts_from_csv_have_null_indicators(spark, tmp_path):
    header = "fact_id,ticker_key,date_key,time_key,open_price,high_price,low_price,close_price,volume,created_at"
    (tmp_path / "fact_stock_prices.csv").write_text(
        f"{header}\n7,1,20240101,1,1,2,1,1.5,9,2024-01-01T16:00:00Z\n"
    )
    assert collect_sorted(
        read_facts(spark, str(tmp_path)), "fact_id", "close_price", "ma_7"
    ) == [(7, 1.5, None)]


@pytest.mark.parametrize("job", [clean_bars, stream_stats_panel])
def test_missing_table_raises_error(spark, tmp_path, job):
    with pytest.raises(MissingTableError, match="raw_bars"):
        job(spark, str(tmp_path / "mistyped"))
