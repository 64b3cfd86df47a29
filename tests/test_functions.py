from __future__ import annotations

import math
import sys
import uuid
from datetime import date, datetime, timezone

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.functions import dates, numbers, text
from tests.builders import make_df


def evaluate(spark, sql_expr: str, data_type: str, values: list) -> list:
    df = make_df(spark, f"place int, x {data_type}", enumerate(values)).selectExpr(
        "place", f"{sql_expr} AS y"
    )
    return df.toArrow().sort_by("place")["y"].to_pylist()


def test_round_result_rounds_and_replaces_non_finite_values_with_null(spark):
    values = [5.0, 3.14159, -2.71828, 1e308, math.nan, math.inf, -math.inf, None]
    rounded = evaluate(spark, numbers.round_result("x"), "double", values)
    assert rounded == [5.0, 3.1416, -2.7183, 1e308, None, None, None, None]


def test_rounding_does_not_return_negative_zero(spark):
    for round_fn in (numbers.round_result, numbers.round_half_up):
        assert str(evaluate(spark, round_fn("x"), "double", [-0.00001])) == "[0.0]"


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.floats(-1e300, 1e300), max_size=200))
def test_round_half_up_matches_reference_exactly(spark, generated_values):
    values = [0.00015, -0.00015, 0.00003, 9.3e14, 5.4321e17, -7e20, *generated_values]
    expected = [float(math.floor(x * 10000 + 0.5)) / 10000 for x in values]
    assert evaluate(spark, numbers.round_half_up("x"), "double", values) == expected


def test_whitespace_constant_matches_unicode_property():
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assert "".join(regex.findall(r"\p{White_Space}", all_chars)) == text.WHITE_SPACE


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    values = [f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}", text.WHITE_SPACE, "​A", None]
    assert evaluate(spark, text.strip("x"), "string", values) == ["a b", "", "​A", None]


def test_deterministic_uuids_are_valid_stable_and_distinct(spark):
    first, repeated, other = evaluate(
        spark, text.deterministic_uuid("x"), "string", ["a", "a", "b"]
    )
    assert first == repeated != other
    assert uuid.UUID(first).version == 4 and str(uuid.UUID(first)) == first


def test_bar_dates_are_parsed_as_utc_during_session_time_zone_dst_gap(spark):
    parsed = evaluate(
        spark,
        dates.parse_bar_date("x"),
        "string",
        ["2024-03-10T02:30:00", "1969-12-31"],
    )
    assert parsed == [
        datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc),
        datetime(1969, 12, 31, tzinfo=timezone.utc),
    ]


def test_utc_day_rounds_down_before_the_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc),
        datetime(2024, 1, 1, tzinfo=timezone.utc),
    ]
    assert evaluate(spark, dates.utc_day("x"), "timestamp", timestamps) == [
        date(1969, 12, 31),
        date(2024, 1, 1),
    ]


def test_trading_session_boundaries(spark):
    sessions = evaluate(
        spark,
        dates.trading_session("x"),
        "int",
        [9 * 60 + 29, 9 * 60 + 30, 16 * 60 + 59, 17 * 60],
    )
    assert sessions == ["pre_market", "regular", "regular", "after_hours"]
