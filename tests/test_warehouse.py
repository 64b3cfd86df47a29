from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from barloom.errors import ConcurrentWriteError, TickerNotFoundError
from barloom.plans import loads, star
from barloom.sources.inputs import read_table
from barloom.warehouse.facts import with_stored_types
from barloom.warehouse.store import Warehouse
from tests.awkward_market import generate_edge_case_tables
from tests.builders import (
    NOON,
    bar,
    bars,
    write_input_tables,
    day,
    make_df,
    with_record_ids,
    collect_sorted,
)

TEN = Decimal(10)


def make_fact(fact_id: int, ticker_key: int, date_key: int, time_key: int = 1) -> tuple:
    return fact_id, ticker_key, date_key, time_key, TEN, TEN, TEN, TEN, 100, NOON


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write inputs where AA exists with a duplicate fact, BB and CC are new, and fact 14 has an orphaned ticker key."""
    return write_input_tables(
        tmp_path_factory.mktemp("market"),
        raw_bars=with_record_ids(
            [
                *bars("AA", [10, 11, 12]),
                bar("BB", -1),
                bar("BB", 0, 2e8, 2e8),
                bar("CC"),
            ]
        ),
        fact_stock_prices=[
            make_fact(10, 5, 20220103),
            make_fact(11, 5, 20240101),
            make_fact(12, 5, 20240102),
            make_fact(13, 5, 20240102),
            make_fact(14, 6, 20240101),
        ],
        dim_ticker=[
            (
                5,
                "AA",
                "Aa Ltd",
                "Tools",
                "Saws",
                7,
                date(2020, 1, 1),
                None,
                True,
                1,
                NOON,
            )
        ],
        dim_date=[(20220103, date(2022, 1, 3)), (20240101, day(0)), (20240102, day(1))],
        dim_time=[(1, 16, 0, "1mo")],
        vendor_profiles=[
            {
                "snapshot_id": 1,
                "symbol": "AA",
                "fetched_at": NOON,
                "company_name": "Aa Group",
            },
            {
                "snapshot_id": 2,
                "symbol": "BB",
                "fetched_at": NOON,
                "company_name": "",
                "sector": "Fuels",
            },
        ],
        vendor_history=[
            (i, "AA", day(i), 10.0, 12.0, 9.0, 11.0, 5, None) for i in range(9)
        ]
        + [(20, "BAD", day(0), 10.0, 1.0, 9.0, 11.0, 5, None)],
        load_requests=[(1, NOON, "AA", "5y", None), (2, NOON, "AA", "1y", None)],
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "warehouse")


def test_cast_to_stored_types_is_exact_or_null_on_overflow(spark):
    prices = [0.0001, 0.1, 1.0005, 12345678.9012, 99999999.9999, 1e8, 1e300]
    rows = [(n, price, 33.33) for n, price in enumerate(prices)]
    result = with_stored_types(
        make_df(spark, "n int, close_price double, rsi double", rows)
    )
    expected = [Decimal(str(price)) if price < 1e8 else None for price in prices]
    assert collect_sorted(result) == [
        (n, price, Decimal("33.33")) for n, price in enumerate(expected)
    ]


def test_initial_load_builds_valid_star_schema_and_is_idempotent(
    spark, data_dir, output, tmp_path
):
    initial_rows = collect_sorted(
        loads.warehouse_initial_load(spark, data_dir, output),
        "fact_id",
        "ticker_key",
        "ticker_symbol",
    )
    assert len({fact_id for fact_id, _, _ in initial_rows}) == len(initial_rows) == 5
    assert (
        len({row[1:] for row in initial_rows})
        == len({row[1] for row in initial_rows})
        == 3
    )
    assert star.fact_key_integrity(spark, output).isEmpty()
    partitions = tmp_path.glob("warehouse/fact_stock_prices/*/fact_month=*")
    assert {path.name for path in partitions} == {
        "fact_month=202312",
        "fact_month=202401",
    }
    dtypes = dict(spark.read.parquet(f"{output}/fact_stock_prices").dtypes)
    assert (dtypes["ma_7"], dtypes["rsi"], dtypes["volatility"]) == (
        "decimal(12,4)",
        "decimal(5,2)",
        "decimal(8,4)",
    )
    assert collect_sorted(
        spark.read.parquet(f"{output}/oversized_bars"), "record_id"
    ) == [(5,)]

    rerun_df = loads.warehouse_initial_load(spark, data_dir, output)
    assert (
        collect_sorted(rerun_df, "fact_id", "ticker_key", "ticker_symbol")
        == initial_rows
    )


def test_incremental_load_resumes_after_failure_without_partial_or_duplicate_facts(
    spark, data_dir, output, failing_write
):
    existing_facts = collect_sorted(read_table(spark, data_dir, "fact_stock_prices"))
    Warehouse(spark, output).copy_from(data_dir)
    with failing_write("fact_stock_prices"), pytest.raises(OSError):
        loads.warehouse_incremental_load(spark, data_dir, output)
    assert (
        collect_sorted(read_table(spark, output, "fact_stock_prices")) == existing_facts
    )

    inserted_df = loads.warehouse_incremental_load(spark, data_dir, output)
    assert collect_sorted(inserted_df, "ticker_symbol", "trade_day") == [
        ("AA", day(2)),
        ("BB", day(-1)),
        ("CC", day(0)),
    ]
    assert loads.warehouse_incremental_load(spark, data_dir, output).isEmpty()
    facts = collect_sorted(read_table(spark, output, "fact_stock_prices"))
    assert (
        facts[:5] == existing_facts
        and len({row[0] for row in facts}) == len(facts) == 8
    )
    assert collect_sorted(star.fact_key_integrity(spark, output)) == [(14, "ticker", 6)]


def test_corrections_upsert_facts_and_rewrite_only_affected_partitions(
    spark, data_dir, output, tmp_path
):
    upserted_df = loads.fact_corrections_upsert(spark, data_dir, output).filter(
        "ticker = 'AA'"
    )
    assert collect_sorted(upserted_df, "trade_day", "action", "facts_written") == [
        (day(1), "updated", 2),
        (day(2), "inserted", 1),
    ]
    facts = collect_sorted(
        read_table(spark, output, "fact_stock_prices"),
        "fact_id",
        "ticker_key",
        "close_price",
    )
    assert (
        facts[:5] == [(10, 5, 10), (11, 5, 10), (12, 5, 11), (13, 5, 11), (14, 6, 10)]
        and len(facts) == 8
    )
    assert (
        len(list(tmp_path.glob("warehouse/fact_stock_prices/*/fact_month=202201"))) == 1
    )

    assert loads.fact_corrections_upsert(spark, data_dir, output).isEmpty()
    assert (
        collect_sorted(
            read_table(spark, output, "fact_stock_prices"),
            "fact_id",
            "ticker_key",
            "close_price",
        )
        == facts
    )


def test_load_tickers_reports_status_per_ticker_and_is_idempotent(
    spark, data_dir, output
):
    status_df = loads.load_tickers(spark, data_dir, "none, aa,,bad,AA", "5d", output)
    assert collect_sorted(
        status_df, "item_no", "ticker", "error_code", "loaded_records"
    ) == [
        (1, "NONE", "no_data", None),
        (2, "AA", None, 5),
        (3, "", "ticker_required", None),
        (4, "BAD", "no_valid_records", None),
        (5, "AA", None, 0),
    ]
    rerun_df = loads.load_tickers(spark, data_dir, "AA", "5d", output)
    assert collect_sorted(rerun_df, "status", "loaded_records") == [("success", 0)]
    latest_df = star.latest_facts(spark, output, "aa", limit=2)
    assert collect_sorted(latest_df, "recency", "date_key") == [
        (1, 20240109),
        (2, 20240108),
    ]
    with pytest.raises(TickerNotFoundError):
        star.latest_facts(spark, output, "bad")


def test_registered_tickers_get_next_surrogate_keys_and_default_values(
    spark, data_dir, output
):
    start_date = datetime.now(timezone.utc).date()
    loads.dim_ticker_register(spark, data_dir, output)
    existing_row, *new_rows = collect_sorted(read_table(spark, output, "dim_ticker"))
    assert [existing_row] == collect_sorted(read_table(spark, data_dir, "dim_ticker"))
    assert [row[0] for row in new_rows] == [6, 7]
    assert sorted(row[1:6] for row in new_rows) == [
        ("BB", "BB Corporation", "Fuels", "Software", 10**9),
        ("CC", "CC Corporation", "Technology", "Software", 10**9),
    ]
    assert all(
        row[6] >= start_date and row[7:10] == (None, True, 1) for row in new_rows
    )


@pytest.mark.parametrize(
    "job, table, keys",
    [
        (loads.dim_ticker_register, "dim_ticker", [5, 6, 7]),
        (loads.ticker_history_merge, "dim_ticker", [5, 6, 7]),
        (loads.dim_time_extend, "dim_time", [1, 2, 3]),
        (
            loads.dim_date_extend,
            "dim_date",
            [20220103, 20231231, 20240101, 20240102, 20240103],
        ),
    ],
)
def test_dimension_load_is_idempotent(spark, data_dir, output, job, table, keys):
    job(spark, data_dir, output)
    initial_rows = collect_sorted(read_table(spark, output, table))
    assert [row[0] for row in initial_rows] == keys
    job(spark, data_dir, output)
    assert collect_sorted(read_table(spark, output, table)) == initial_rows


def test_deduplication_is_idempotent(spark, data_dir, output):
    deduplicated_df = loads.fact_deduplicate(spark, data_dir, output)
    assert collect_sorted(deduplicated_df, "fact_id", "copies_removed") == [
        (10, 0),
        (11, 0),
        (12, 1),
        (14, 0),
    ]
    rerun_df = loads.fact_deduplicate(spark, output, output)
    assert collect_sorted(rerun_df, "fact_id", "copies_removed") == [
        (10, 0),
        (11, 0),
        (12, 0),
        (14, 0),
    ]


def test_backfill_writes_every_fact_unchanged(spark, data_dir, output):
    backfilled_df = loads.fact_indicator_backfill(spark, data_dir, output)
    assert collect_sorted(backfilled_df, "fact_id") == [(10,), (11,), (12,)]
    existing_facts = collect_sorted(read_table(spark, data_dir, "fact_stock_prices"))
    assert (
        collect_sorted(read_table(spark, output, "fact_stock_prices")) == existing_facts
    )


def test_in_place_maintenance_preserves_loaded_facts(spark, data_dir, output):
    loads.load_tickers(spark, data_dir, "AA", "1y", output)
    fact_table = Warehouse(spark, output).facts
    before = collect_sorted(fact_table.read())
    assert collect_sorted(fact_table.read(), "ma_7", "daily_return") == [(11, 10)] * 9
    for maintenance_job in (loads.fact_deduplicate, loads.fact_indicator_backfill):
        maintenance_job(spark, output, output)
        assert collect_sorted(fact_table.read()) == before


def test_new_tickers_use_attributes_from_latest_bar(spark, tmp_path, output):
    records = [
        bar("AA", 1, sector="Fuels", industry="", market_cap=7),
        bar("AA", 0, sector="Old", industry="Old"),
    ]
    loads.warehouse_initial_load(
        spark,
        write_input_tables(tmp_path / "in", raw_bars=with_record_ids(records)),
        output,
    )
    tickers = read_table(spark, output, "dim_ticker")
    assert collect_sorted(tickers, "sector", "industry", "market_cap") == [
        ("Fuels", "Software", 7)
    ]


def test_load_materializes_facts_once_before_writing(
    spark, data_dir, output, stored_frames
):
    loads.warehouse_initial_load(spark, data_dir, output)
    wide_schemas = [df.columns for df in stored_frames if "close_price" in df.columns]
    assert sum("_serial" in columns for columns in wide_schemas) == 1
    assert len(wide_schemas) == len(["staged", "fact_stock_prices", "oversized_bars"])


def test_concurrent_load_fails_instead_of_duplicating_facts(spark, data_dir, output):
    stale_warehouse = Warehouse(spark, output)
    assert stale_warehouse.named_facts().isEmpty()
    loads.load_tickers(spark, data_dir, "AA", "1d", output)
    candidate_df = make_df(
        spark,
        "ticker_symbol string, trade_day date, period_code string",
        [("BB", day(0), "1d")],
    )
    with pytest.raises(ConcurrentWriteError):
        stale_warehouse.load(candidate_df)
    assert collect_sorted(Warehouse(spark, output).named_facts(), "ticker_symbol") == [
        ("AA",)
    ]


def test_history_repair_is_atomic_and_idempotent(
    spark, tmp_path, output, failing_write
):
    data_dir = write_input_tables(tmp_path / "in", **generate_edge_case_tables(seed=3))

    def collect_tables(folder: str) -> list[list[tuple]]:
        return [
            collect_sorted(read_table(spark, folder, name))
            for name in ("fact_stock_prices", "dim_ticker")
        ]

    Warehouse(spark, output).copy_from(data_dir)
    with failing_write("dim_ticker"), pytest.raises(OSError):
        loads.warehouse_history_repair(spark, data_dir, output)
    before = collect_tables(data_dir)
    assert collect_tables(output) == before

    loads.warehouse_history_repair(spark, data_dir, output)
    after = collect_tables(output)
    assert [(row[0], *row[2:]) for row in after[0]] == [
        (row[0], *row[2:]) for row in before[0]
    ]
    assert star.ticker_history_audit(spark, output).filter("NOT is_sound").isEmpty()
    assert star.facts_point_in_time(spark, output).filter("key_differs").isEmpty()
    assert (
        loads.warehouse_history_repair(spark, data_dir, output)
        .filter("rows_merged + facts_moved > 0")
        .isEmpty()
    )
    assert collect_tables(output) == after
