"""Test payload parsing with synthetic, deliberately malformed JSON bodies."""

from __future__ import annotations

import json

from barloom.operators import payloads
from tests.builders import NOON, make_df, collect_sorted

RECORD = {
    "Ticker": "abc",
    "Date": "2024-01-02",
    "Open": 10,
    "High": 12.5,
    "Low": 9,
    "Close": 11,
    "Volume": 100,
}
VALID_POST = json.dumps({"raw_data": [RECORD]})


def parse_post_bodies(spark, bodies):
    posts = make_df(
        spark,
        "transform_posts",
        [(post_id, NOON, body) for post_id, body in enumerate(bodies)],
    )
    return payloads.parse_records_lenient(
        payloads.explode_post_elements(payloads.parse_posts(posts))
    )


def parse_response_bodies(spark, bodies):
    rows = [(response_id, NOON, body) for response_id, body in enumerate(bodies)]
    return payloads.parse_responses(make_df(spark, "extract_responses", rows))


def test_only_well_formed_json_objects_are_readable(spark):
    cases = {
        f" \n{VALID_POST}\n": "success",
        VALID_POST.replace(
            '"Open"', '"note": {"a": 1, "a": 2}, "Low": 9, "Open"'
        ): "success",
        '{"raw_data": []}': "no_valid_records",
        '{"raw_data": [null, 1, "x", [], {}]}': "no_valid_records",
        '{"raw_data": null}': "raw_data_not_list",
        '{"raw_data": "[]"}': "raw_data_not_list",
        '{"Raw_Data": []}': "raw_data_required",
        **{
            VALID_POST + suffix: "unreadable"
            for suffix in [" x", "]", "}", ",", ",1", ",1]", VALID_POST]
        },
        **dict.fromkeys([None, "", "null", f"[{VALID_POST}]"], "unreadable"),
        **dict.fromkeys([VALID_POST[:-1], VALID_POST.replace('"', "'")], "unreadable"),
        **{
            VALID_POST.replace("12.5", number): "unreadable"
            for number in ["NaN", "012", "12.5,"]
        },
    }
    outcomes = collect_sorted(
        payloads.summarize_posts(parse_post_bodies(spark, cases)), "post_id", "status"
    )
    assert dict(zip(cases, (status for _, status in outcomes))) == cases


def test_lenient_parsing_coerces_values_or_drops_record(spark):
    valid_cases = [
        ({}, (10.0, 100, 0.0, "", None)),
        (
            {"Open": "1.05e1", "Volume": "+7", "Dividend": ".5"},
            (10.5, 7, 0.5, "", None),
        ),
        ({"Volume": 7.9, "marketCap": 12.9, "sector": None}, (10.0, 7, 0.0, None, 12)),
        (
            {"Volume": 2**63 - 1, "marketCap": "12", "sector": 5},
            (10.0, 2**63 - 1, 0.0, None, None),
        ),
        (
            {"Volume": -0.5, "marketCap": 1e30, "open": "x", "SECTOR": "x"},
            (10.0, 0, 0.0, "", None),
        ),
    ]
    invalid_cases = [
        *(
            {"Open": value}
            for value in ["1,0", "10d", "0x1p3", "NaN", "", True, [10], None]
        ),
        *({"Volume": value} for value in ["7.0", 2**63, str(2**63), True]),
        *({"Dividend": value} for value in [None, "n/a"]),
        {"Ticker": True},
        {"Date": 20240102},
    ]
    body = json.dumps(
        {
            "raw_data": [
                {**RECORD, **fields}
                for fields in [*(fields for fields, _ in valid_cases), *invalid_cases]
            ]
        }
    )
    cleaned = payloads.clean_records(parse_post_bodies(spark, [body]), ("record_no",))
    assert collect_sorted(
        cleaned, "record_no", "open_price", "volume", "dividend", "sector", "market_cap"
    ) == [
        (record_no, *expected) for record_no, (_, expected) in enumerate(valid_cases, 1)
    ]


def test_records_are_numbered_in_document_order_and_typed_strictly(spark):
    data = {
        "ZZ": [RECORD, 5],
        "M.'\"": [{"Open": "10", "Volume": 1200.0}],
        "bad": {"error": "x"},
        "AA": [{"Ticker": 1}],
    }
    body = json.dumps({"data": data, "batch_id": 7}).replace(
        '"Open": 10,', '"Open": 1e999,'
    )
    records = payloads.parse_records_strict(
        payloads.explode_response_elements(parse_response_bodies(spark, [body]))
    )
    assert collect_sorted(
        records, "record_no", "batch_id", "entry_name", "ticker", "open_price", "volume"
    ) == [
        (1, "unknown", "ZZ", "abc", None, 100),
        (2, "unknown", "ZZ", None, None, None),
        (3, "unknown", "M.'\"", None, None, 1200),
        (4, "unknown", "AA", None, None, None),
    ]


def test_response_summary_reports_status_and_counts(spark):
    cases = {
        '{"data": {"A": [1, 2], "a": [], "B": "[1]", "C": null}}': ("ok", 2, 2, 2),
        '{"data": {"A": [1], "A": [2]}}': ("ok", 1, 0, 1),
        '{"data": {"A": {"error": "x"}}}': ("no_records", 0, 1, 0),
        '{"data": {}}': ("no_records", 0, 0, 0),
        **dict.fromkeys(
            ['{"data": []}', '{"data": ""}', '{"data": "{}"}', '{"DATA": {}}'],
            ("no_data_key", 0, 0, 0),
        ),
        '{"data": [{"data": {"A": [1]}}]}': ("no_data_key", 0, 0, 0),
        '{"data": {"A": [1]}} trailing': ("unreadable", 0, 0, 0),
    }
    outcomes = collect_sorted(
        payloads.summarize_responses(parse_response_bodies(spark, cases))
    )
    assert dict(zip(cases, (outcome[1:] for outcome in outcomes))) == cases


def test_oversized_or_deeply_nested_values_do_not_drop_valid_records(spark):
    long_number = "9" * 1002
    nested = '[{"a":' * 20_000 + "1" + "}]" * 20_000
    valid = [
        f'"x": {long_number}',
        f'"{"k" * 60_000}": 1',
        f'"x": "{"t" * 21_000_000}"',
        f'"x": {nested}',
    ]
    invalid = [
        f'"x": 0{long_number}',
        f'"x": {nested.replace("1", "NaN")}',
        f'"x": {nested[:-1]}',
        f'"x": {long_number},',
    ]
    extra_field_posts = [
        VALID_POST.replace('"Open"', f'{member}, "Open"') for member in valid + invalid
    ]
    long_price_post = VALID_POST.replace('"Open": 10', f'"Open": 10.{"0" * 1100}')
    overflow_post = json.dumps(
        {"raw_data": [RECORD, {**RECORD, "Volume": int(long_number)}]}
    )
    outcomes = payloads.summarize_posts(
        parse_post_bodies(spark, [long_price_post, overflow_post, *extra_field_posts])
    )
    expected = [("success", 1)] * 6 + [("unreadable", None)] * 4
    assert [
        row[1:]
        for row in collect_sorted(outcomes, "post_id", "status", "records_processed")
    ] == expected

    response = json.dumps(
        {"batch_id": "b", "x": int(long_number), "data": {"Z": [RECORD], "A": [RECORD]}}
    )
    records = payloads.parse_records_strict(
        payloads.explode_response_elements(parse_response_bodies(spark, [response]))
    )
    assert collect_sorted(records, "record_no", "batch_id", "entry_name", "volume") == [
        (1, "b", "Z", 100),
        (2, "b", "A", 100),
    ]
