"""Streams give the result of their definition however the input is cut, stopped and replayed."""

from __future__ import annotations

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barloom.errors import NoDataError
from barloom.plans.dashboard import ticker_charts, ticker_panels
from barloom.plans.scheduler import recent_errors, run_status
from barloom.plans.star import ticker_history_audit
from barloom.sources.inputs import read_table
from barloom.sources.outputs import Output
from barloom.streaming.extract_ingest import get_error_table, stream_extract_ingest
from barloom.streaming.fact_load import get_quarantine_table, stream_fact_load
from barloom.streaming.indicators import stream_indicators
from barloom.streaming.live_stats import stream_stats_panel
from barloom.streaming.load_cycle import (
    scheduled_load_cycle,
    standing_watchlist_cycle,
    get_tick_table,
)
from barloom.streaming.run_health import stream_run_health
from barloom.streaming.runner import Schedule
from barloom.streaming.ticker_versions import stream_ticker_history
from tests.awkward_market import generate_edge_case_tables
from tests.builders import (
    NOON,
    make_arrow_table,
    bar,
    bars,
    write_input_tables,
    day,
    with_record_ids,
    collect_sorted,
)
from tests.comparison import assert_matches_definition

MARKET = generate_edge_case_tables(seed=2)

INPUTS = {
    stream_fact_load: "raw_bars",
    stream_extract_ingest: "extract_responses",
    scheduled_load_cycle: "load_requests",
    stream_indicators: "raw_bars",
    stream_stats_panel: "raw_bars",
    stream_ticker_history: "vendor_profiles",
    stream_run_health: "scheduler_calls",
}


class Stream:
    """One streaming job with an input folder that the test delivers files to."""

    def __init__(self, spark, folder: Path, job, table: str) -> None:
        self.spark = spark
        self.job = job
        self.table = table
        self.data_dir = folder / "in"
        self.output = Output(spark, str(folder / "out"), job.__name__)
        self.deliveries = 0
        (self.data_dir / f"{table}.parquet").mkdir(parents=True)

    def deliver(self, *files: list, days_old: int = 0) -> Stream:
        for rows in files:
            self.deliveries += 1
            path = (
                self.data_dir / f"{self.table}.parquet" / f"{self.deliveries}.parquet"
            )
            pq.write_table(make_arrow_table(self.table, rows), path)
            os.utime(path, (NOON.timestamp() + self.deliveries - 86400 * days_old,) * 2)
        return self

    def with_history(self, quotes: list) -> Stream:
        pq.write_table(
            make_arrow_table("vendor_history", quotes),
            self.data_dir / "vendor_history.parquet",
        )
        return self

    def run(self, schedule: Schedule = Schedule(once=True, files_per_batch=1)):
        return self.job(self.spark, str(self.data_dir), self.output.folder, schedule)

    def run_and_check(self):
        result = self.run()
        assert_matches_definition(result.toArrow(), self.job.__name__, self.data_dir)
        return result


@pytest.fixture
def stream(spark, tmp_path):
    return lambda job, table: Stream(spark, tmp_path, job, table)


def quote(offset: int, volume: int = 5) -> tuple:
    return offset, "A", day(offset), 10.0, 11.0, 10.0, 11.0, volume, None


def get_ordered_rows(table: str) -> list:
    return (
        sorted(MARKET[table], key=lambda row: (row[1], row[0]))
        if table == "load_requests"
        else MARKET[table]
    )


def split_into_thirds(rows: list, shuffled: bool = False) -> list[list]:
    rows = Random(0).sample(rows, len(rows)) if shuffled else rows
    return [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]


@pytest.mark.parametrize(
    "job, table, any_order, written_last",
    [
        (stream_fact_load, "raw_bars", False, "quarantine"),
        (stream_extract_ingest, "extract_responses", False, "accepted_batches"),
        (stream_indicators, "raw_bars", True, "bar_counts"),
        (stream_stats_panel, "raw_bars", True, "statistics"),
        (stream_ticker_history, "vendor_profiles", True, "dim_ticker"),
        (stream_run_health, "scheduler_calls", True, "hourly_runs"),
    ],
)
def test_stop_in_mid_batch_and_replay_of_a_finished_batch(
    stream, failing_write, job, table, any_order, written_last
):
    first, second, third = split_into_thirds(MARKET[table], any_order)
    running = stream(job, table)
    running.deliver(first).run_and_check()

    # Without its commit record Spark takes the finished first micro-batch for unfinished, and repeats it.
    for record in Path(running.output.folder).glob("checkpoints/*/commits/*"):
        record.unlink()
    running.run_and_check()

    with failing_write(written_last), pytest.raises(StreamingQueryException):
        running.deliver(second).run()
    running.deliver(third).run_and_check()


def test_no_stream_passes_over_a_file_that_is_much_older_than_those_before_it(
    spark, tmp_path
):
    def follow(job, table: str) -> None:
        first, second, third = split_into_thirds(get_ordered_rows(table))
        running = Stream(spark, tmp_path / job.__name__, job, table).with_history(
            MARKET["vendor_history"]
        )
        running.deliver(first).run()
        running.deliver(second + third, days_old=100).run_and_check()

    with ThreadPoolExecutor() as pool:
        list(pool.map(follow, INPUTS, INPUTS.values()))


def test_ordered_streams_follow_the_ids_and_not_the_file_times(spark, tmp_path):
    def follow(job) -> None:
        first, second, third = split_into_thirds(get_ordered_rows(INPUTS[job]))
        running = Stream(spark, tmp_path / f"{job.__name__} 100%", job, INPUTS[job])
        running.with_history(MARKET["vendor_history"])
        running.deliver(third[::2] + second, third[1::2] + first).run_and_check()

    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                follow, [stream_fact_load, stream_extract_ingest, scheduled_load_cycle]
            )
        )


def test_ids_that_arrive_after_higher_ones_are_loaded_and_reported(stream):
    first, second, third = with_record_ids([bar("A", 0), bar("A", 1), bar("A", 0)])
    running = stream(stream_fact_load, "raw_bars")
    running.deliver([third]).run()
    running.deliver([]).run()
    assert collect_sorted(running.deliver([first, second]).run(), "record_id") == [
        (2,),
        (3,),
    ]
    (report,) = Path(running.output.path("reports")).glob("*.json")
    assert json.loads(report.read_text())["rows_out_of_order"] == 2


def test_the_streamed_dimension_is_sound_and_its_keys_are_stable(spark, stream):
    def snapshot(number: int, days: int, sector: str) -> dict:
        return {
            "snapshot_id": number,
            "symbol": "A",
            "fetched_at": NOON + timedelta(days=days),
            "sector": sector,
        }

    running = stream(stream_ticker_history, "vendor_profiles")
    keys = []
    for arrival in [
        (1, 0, "first"),
        (2, 9, "last"),
        (3, 5, "late"),
        (4, 5, "first"),
        (5, 7, "later"),
    ]:
        running.deliver([snapshot(*arrival)]).run()
        keys.append(
            dict(
                collect_sorted(
                    read_table(spark, running.output.folder, "dim_ticker"),
                    "sector",
                    "ticker_key",
                )
            )
        )
    assert keys[2:] == [
        {"first": 1, "last": 2, **more} for more in ({"late": 3}, {}, {"later": 4})
    ]
    assert collect_sorted(
        ticker_history_audit(spark, running.output.folder), "versions", "is_sound"
    ) == [(3, True)]


def test_a_refresh_stores_all_panels_and_leaves_no_stale_ones(spark, stream):
    running = stream(scheduled_load_cycle, "load_requests").with_history(
        [quote(0), quote(1)]
    )
    running.deliver([(1, NOON, "a", "1d", None)]).run()
    served = ticker_panels(spark, running.output.folder, "a")
    assert collect_sorted(served, "panel", "data_points", "bars") == [
        ("histogram", None, 2),
        ("series", None, None),
        ("series", None, None),
        ("statistics", 2, None),
    ]
    running.with_history([quote(0), quote(1), quote(3000, volume=-1)]).deliver(
        [(2, NOON, "a", "1d", None)]
    ).run()
    assert ticker_charts(spark, running.output.folder, "a", "5y").isEmpty()
    with pytest.raises(NoDataError):
        ticker_panels(spark, running.output.folder, "a", "1d")


def test_a_watchlist_picks_up_new_quotes_without_any_request_and_logs_idle_ticks(
    spark, stream
):
    running = stream(scheduled_load_cycle, "load_requests")
    for quotes in (1, 1, 3):
        running.with_history([quote(offset) for offset in range(quotes)])
        facts = scheduled_load_cycle(
            spark, str(running.data_dir), running.output.folder, watchlist="a,none"
        )
    assert (
        facts.count() == ticker_charts(spark, running.output.folder, "A").count() == 3
    )
    ticks = collect_sorted(
        get_tick_table(running.output).read(), "run_id", "status", "facts_loaded"
    )
    assert [tick[1:] for tick in ticks] == [
        ("completed", 1),
        ("completed", 0),
        ("completed", 2),
    ]


def test_logged_ticks_resume_after_a_stop_and_are_each_served_once(
    spark, tmp_path, failing_write
):
    times = [datetime(2024, 1, number, tzinfo=timezone.utc) for number in (1, 1, 3)]
    calls = [
        (number, number, "load", time, 1, 200) for number, time in enumerate(times)
    ]
    data_dir = write_input_tables(
        tmp_path / "in", vendor_history=map(quote, range(9)), scheduler_calls=calls
    )
    output = Output(spark, str(tmp_path / "out"), "test")

    def run() -> list[tuple]:
        facts = standing_watchlist_cycle(
            spark, data_dir, output.folder, watchlist="A", at_logged_times=True
        )
        return collect_sorted(facts, "trade_day", "run_id")

    with failing_write("ticks"), pytest.raises(OSError):
        run()
    assert run() == run() == [(day(0), 0), (day(1), 2), (day(2), 2)]
    assert collect_sorted(get_tick_table(output).read(), "run_id", "facts_loaded") == [
        (0, 1),
        (1, 0),
        (2, 2),
    ]


def test_load_cycle_logs_each_run_and_loses_no_request(spark, stream, failing_write):
    first, second, third = split_into_thirds(get_ordered_rows("load_requests"))
    running = stream(scheduled_load_cycle, "load_requests")
    with pytest.raises(StreamingQueryException):
        running.deliver(first).run()
    pq.write_table(
        make_arrow_table("vendor_history", MARKET["vendor_history"]),
        running.data_dir / "vendor_history.parquet",
    )
    with failing_write("charts"):
        running.run_and_check()
    running.deliver(second + third + first).run_and_check()

    statuses = collect_sorted(
        run_status(spark, running.output.folder), "run_id", "status"
    )
    assert [status for _, status in statuses] == ["error", "partial", "completed"]
    report_files = sorted(Path(running.output.path("reports")).glob("*.json"))
    *reports, repeats = [json.loads(path.read_text()) for path in report_files]
    assert 0 < repeats["rows_out_of_order"] <= len(first)
    assert [(report["run_id"], report["status"]) for report in reports] == statuses
    assert collect_sorted(
        recent_errors(spark, running.output.folder, 1), "error_text"
    ) == [("stopped by the test",)]
    charts = spark.read.parquet(running.output.path("charts"))
    assert charts.filter("symbol = 'HOT' AND period_code = '5y'").count() > 100


def test_quarantine_holds_invalid_and_oversized_records(stream):
    running = stream(stream_fact_load, "raw_bars")
    facts = running.deliver(
        with_record_ids(
            [bar(close=2e8, opening=2e8), bar(close=2000.0), bar(volume=-1), bar()]
        )
    ).run()
    assert collect_sorted(facts, "record_id") == [(4,)]
    assert collect_sorted(
        get_quarantine_table(running.output).read(), "record_id", "reason"
    ) == [
        (1, "does_not_fit"),
        (2, "does_not_fit"),
        (3, "bad_volume"),
    ]


def test_unusable_bodies_and_ticker_errors_are_set_aside(stream):
    # A cut-off body, made up for the test.
    bodies = [
        '{"batch_id": "b", "da',
        '{"batch_id": "b", "data": {"A": {"error": "slow down"}}}',
    ]
    running = stream(stream_extract_ingest, "extract_responses")
    running.deliver([(number, NOON, body) for number, body in enumerate(bodies)]).run()
    assert collect_sorted(get_error_table(running.output).read()) == [
        (0, "unreadable", None, bodies[0]),
        (1, "ticker_error", "A", "slow down"),
    ]


def test_indicators_switch_on_as_histories_grow_and_only_the_affected_bars_are_rewritten(
    spark, stream
):
    a = bars("A", [10 + i % 9 for i in range(200)])
    b = bars("B", range(1, 8))
    records = with_record_ids([*a[:7], *b, *a[7:], bar("A", 190, 50.0)])
    running = stream(stream_indicators, "raw_bars")
    for delivery, filled in [
        (records[:7], 0),
        (records[7:13], 7),
        (records[13:-1], 207),
        (records[-1:], 207),
    ]:
        assert (
            running.deliver(delivery).run_and_check().filter("ma_7 IS NOT NULL").count()
            == filled
        )
    assert (
        spark.read.parquet(
            running.output.path("indicators/commit=00000004-append-*")
        ).count()
        == 10
    )


def test_a_late_call_moves_its_run_to_another_hour_and_status(stream):
    earlier = NOON - timedelta(days=400)
    running = stream(stream_run_health, "scheduler_calls")
    result = running.deliver(
        [(1, 7, "refresh", NOON, 1, 200)], [], [(2, 7, "load", earlier, 1, 201)]
    ).run()
    assert collect_sorted(result) == [(earlier, 1, 1, 0, 0)]


def test_a_following_stream_picks_up_new_files_until_it_is_stopped(spark, stream):
    running = stream(stream_stats_panel, "raw_bars")
    with ThreadPoolExecutor(max_workers=1) as pool:
        following = pool.submit(running.run, Schedule(interval_seconds=1))
        try:
            for batch_no, record in enumerate(with_record_ids(bars("A", [11, 12]))):
                running.deliver([record])
                committed = Path(
                    running.output.path(
                        f"checkpoints/stream_stats_panel/commits/{batch_no}"
                    )
                )
                deadline = time.monotonic() + 120
                while (
                    not committed.exists()
                    and not following.done()
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted(following.result(), "last_close", "data_points") == [
        (12.0, 2)
    ]
