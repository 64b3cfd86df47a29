from __future__ import annotations

import json
import math

from barloom.operators import cleaning
from barloom.plans.feed import clean_rejects
from tests.builders import (
    bar,
    write_input_tables,
    make_df,
    with_record_ids,
    collect_sorted,
)

# Synthetic invalid records, each paired with the first validation rule it fails.
INVALID_RECORD_CASES = [
    ({"volume": None, "ticker": "1"}, "missing_field"),
    ({"open_price": None}, "missing_field"),
    ({"ticker": None}, "bad_ticker"),
    ({"ticker": "AB.C", "low_price": -1.0}, "bad_ticker"),
    ({"ticker": "ABCDEF"}, "bad_ticker"),
    ({"ticker": "A\nB"}, "bad_ticker"),
    ({"ticker": "ÉA"}, "bad_ticker"),
    ({"high_price": math.inf}, "not_finite"),
    ({"high_price": math.nan, "volume": -1}, "not_finite"),
    ({"low_price": 0.0}, "bad_price"),
    ({"volume": -1}, "bad_volume"),
    ({"close_price": 10.00001, "bar_date": None}, "bad_range"),
    *(
        ({"bar_date": text}, "bad_date")
        for text in [
            None,
            "",
            "2023-02-29",
            "0000-01-01",
            "2024-01-01\n",
            "2024-01-01Z",
            "2024-01-01 10:00:00",
        ]
    ),
    *(
        ({"bar_date": f"2024-01-01T{time}"}, "bad_date")
        for time in ["24:00:00", "23:59:60", "10:00", "10:00:00+01:00"]
    ),
]


def test_records_are_accepted_or_rejected_with_first_failed_rule(spark):
    records = make_df(
        spark,
        "raw_bars",
        with_record_ids(
            [*(bar(**fields) for fields, _ in INVALID_RECORD_CASES), bar(volume=0)]
        ),
    )
    expected_reasons = [
        (record_id, reason)
        for record_id, (_, reason) in enumerate(INVALID_RECORD_CASES, 1)
    ]
    assert (
        collect_sorted(cleaning.get_rejected_records(records), "record_id", "reason")
        == expected_reasons
    )
    assert collect_sorted(cleaning.clean(records), "record_id") == [
        (len(INVALID_RECORD_CASES) + 1,)
    ]


def test_clean_normalizes_fields(spark):
    record = bar(
        " abc\r\n",
        close=1e305,
        opening=0.00003,
        dividend=math.nan,
        trailing_pe=math.inf,
        sector="",
    )
    cleaned_df = cleaning.clean(make_df(spark, "raw_bars", with_record_ids([record])))
    assert collect_sorted(
        cleaned_df,
        "ticker",
        "open_price",
        "close_price",
        "dividend",
        "trailing_pe",
        "sector",
        "industry",
    ) == [("ABC", 0.0, 1e305, 0.0, None, "", None)]


def test_quarantine_preserves_raw_fields_and_reports_rejection_reasons(spark, tmp_path):
    records = with_record_ids(
        [bar(), bar(volume=-5, currency="USD"), bar(volume=-6), bar(" ")]
    )
    clean_rejects(
        spark,
        write_input_tables(tmp_path / "in", raw_bars=records),
        str(tmp_path / "out"),
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert collect_sorted(quarantine_df, "record_id", "volume", "currency") == [
        (2, -5, "USD"),
        (3, -6, None),
        (4, 100, None),
    ]
    (report_path,) = (tmp_path / "out/reports").glob("*.json")
    assert json.loads(report_path.read_text())["rejected"] == {
        "bad_volume": 2,
        "bad_ticker": 1,
    }
