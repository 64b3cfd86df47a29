"""Recurring jobs that load new requests or a watchlist, refresh the dashboard and log the run."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, timestamp_micros

from barloom.functions import to_agg_columns
from barloom.operators import run_log
from barloom.operators.extraction import filter_by_symbols
from barloom.operators.periods import DEFAULT_PERIOD, validate_period
from barloom.operators.requests import (
    create_request,
    explode_requested_symbols,
    build_scheduled_requests,
)
from barloom.plans.dashboard import refresh_symbols
from barloom.plans.readers import read_companies, read_requested_history
from barloom.scaling.scratch import checkpoint
from barloom.sources.inputs import read_table
from barloom.sources.outputs import Output
from barloom.sources.schemas import SCHEMAS
from barloom.sources.tables import Table
from barloom.streaming.runner import ON_DEMAND, Schedule, repeat, run_in_order
from barloom.warehouse.dimensions import get_watched_symbols
from barloom.warehouse.facts import REPORTED_MEASURES
from barloom.warehouse.request_loads import RequestLoads, get_requested_facts
from barloom.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def scheduled_load_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = ON_DEMAND,
    watchlist: str | None = None,
) -> DataFrame:
    """Load each new request, refresh the dashboard for its tickers and log the run; return the facts.

    Every cycle is reported as completed, partial or error. Both steps are also logged with the ``scheduler_calls``
    schema, so the scheduler reports can run against ``output_dir``. Tickers in the comma-separated ``watchlist``
    are reloaded after the requests, even if no requests have arrived.
    """
    output = Output(spark, output_dir, "scheduled_load_cycle")
    process_requests = partial(
        run_in_order,
        data_dir,
        "load_requests",
        "unix_micros(requested_at)",
        partial(run_cycle, data_dir),
    )

    def process_requests_and_watchlist() -> None:
        process_requests(output, replace(schedule, once=True))
        run_ticks(
            data_dir, _create_current_tick(spark), watchlist, DEFAULT_PERIOD, output
        )

    if watchlist:
        repeat(process_requests_and_watchlist, schedule)
    else:
        process_requests(output, schedule)
    return get_requested_facts(Warehouse(spark, output.folder).named_facts())


def standing_watchlist_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = ON_DEMAND,
    watchlist: str | None = None,
    period: str = DEFAULT_PERIOD,
    at_logged_times: bool | None = None,
) -> DataFrame:
    """Reload a watchlist on every scheduler tick to pick up new vendor quotes without a request; return the facts.

    ``watchlist`` is comma-separated and defaults to the current symbols in ``dim_ticker``. Each tick reads quotes
    up to its own date, refreshes the dashboard for tickers with new facts, and is recorded in ``ticks`` even if it
    loaded nothing.

    If ``at_logged_times`` is true, the ticks are the unprocessed runs in ``scheduler_calls``; otherwise each tick
    uses the current time. It defaults to true only for a one-off run without a ``watchlist``.
    """
    validate_period(period)
    output = Output(spark, output_dir, "standing_watchlist_cycle")
    use_logged_times = (
        schedule.once and not watchlist if at_logged_times is None else at_logged_times
    )

    def get_pending_ticks() -> DataFrame:
        if not use_logged_times:
            return _create_current_tick(spark)
        runs = run_log.runs(read_table(spark, data_dir, "scheduler_calls")).select(
            "run_id", "started_at"
        )
        return checkpoint(
            runs.join(
                get_tick_table(output).read().filter("status = 'completed'"),
                "run_id",
                "left_anti",
            )
        )

    repeat(
        lambda: run_ticks(
            data_dir, get_pending_ticks(), watchlist, period, output, use_logged_times
        ),
        schedule,
    )
    facts = (
        Warehouse(spark, output.folder)
        .named_facts()
        .filter(col("period_code") == period)
    )
    return facts.selectExpr(
        "ticker_symbol", "trade_day", "source_id AS run_id", *REPORTED_MEASURES
    )


def get_tick_table(output: Output) -> Table:
    """Return the table of watchlist ticks, with one row per tick describing its latest attempt."""
    schema = "run_id bigint, started_at timestamp, status string, facts_loaded bigint"
    return Table(output.spark, output.path("ticks"), schema, key=("run_id",))


def run_cycle(
    data_dir: str, requests: DataFrame, batch_no: str, output: Output
) -> None:
    """Process a batch of requests. The load and refresh steps both run and are logged, even if one fails.

    A failed refresh only leaves panels stale until their tickers are requested again. A failed load stops the
    stream, so the same requests are redelivered and no facts are lost.
    """
    read_history = partial(read_requested_history, output.spark, data_dir, requests)
    load_attempt = _attempt_step(
        "load",
        lambda: _load_symbols(
            explode_requested_symbols(requests), read_history(), data_dir, output
        ),
    )
    _log_run(
        load_attempt,
        _attempt_step("refresh", lambda: refresh_symbols(read_history(), output)),
        output,
        cycle=batch_no,
    )
    if load_attempt.error:
        raise load_attempt.error


def run_ticks(
    data_dir: str,
    ticks: DataFrame,
    watchlist: str | None,
    period: str,
    output: Output,
    may_be_replay: bool = False,
) -> None:
    """Process ticks (run_id, started_at) in a single load, with the same result as processing them sequentially.

    Each fact records its tick's id. With ``may_be_replay``, facts loaded by an interrupted run are included in
    that tick's count.
    """
    spark = output.spark
    min_run_id = ticks.selectExpr("min(run_id)").first()[0]
    if min_run_id is None:
        return

    def read_history(symbols: DataFrame) -> DataFrame:
        return filter_by_symbols(read_table(spark, data_dir, "vendor_history"), symbols)

    def load() -> DataFrame:
        """Load the watchlist and return the fact count per tick and symbol."""
        if watchlist:
            symbols = explode_requested_symbols(
                create_request(spark, watchlist, period)
            ).select("symbol")
        else:
            symbols = get_watched_symbols(read_table(spark, data_dir, "dim_ticker"))
        facts = _load_symbols(
            build_scheduled_requests(symbols, ticks, period),
            read_history(symbols),
            data_dir,
            output,
        )
        if may_be_replay:
            facts = Warehouse(spark, output.folder).named_facts(
                f"source_id >= {min_run_id}L"
            )
        counts = facts.groupBy(
            col("source_id").alias("run_id"), col("ticker_symbol").alias("symbol")
        ).count()
        return checkpoint(counts.join(ticks, "run_id", "left_semi"))

    def refresh() -> None:
        if load_attempt.error:
            raise load_attempt.error
        if not load_attempt.result.isEmpty():
            refresh_symbols(read_history(load_attempt.result), output)

    load_attempt = _attempt_step("load", load)
    status = _log_run(load_attempt, _attempt_step("refresh", refresh), output)
    ticks_with_counts = (
        ticks.withColumn("count", lit(0))
        if load_attempt.error
        else ticks.join(load_attempt.result, "run_id", "left")
    )
    tick_totals = ticks_with_counts.groupBy("run_id", "started_at").agg(
        *to_agg_columns(facts_loaded="coalesce(sum(count), 0)")
    )
    table = get_tick_table(output)
    table.append(tick_totals.withColumn("status", lit(status)))
    table.compact()
    if load_attempt.error:
        raise load_attempt.error


def _create_current_tick(spark: SparkSession) -> DataFrame:
    return create_request(spark, "", DEFAULT_PERIOD).selectExpr(
        "request_id AS run_id", "requested_at AS started_at"
    )


def _load_symbols(
    symbols: DataFrame, history: DataFrame, data_dir: str, output: Output
) -> DataFrame:
    warehouse = Warehouse(output.spark, output.folder)
    candidates = RequestLoads.extract(symbols, history).candidates()
    inserted_facts = warehouse.load(candidates, read_companies(output.spark, data_dir))
    warehouse.compact()
    return inserted_facts


def _log_run(
    load_attempt: _StepAttempt,
    refresh_attempt: _StepAttempt,
    output: Output,
    **report_fields: object,
) -> str:
    """Log both steps, report the run and return its status."""
    call_log = Table(
        output.spark, output.path("scheduler_calls"), SCHEMAS["scheduler_calls"]
    )
    calls = array(
        *(
            attempt.as_call(run_id=load_attempt.started_micros)
            for attempt in (load_attempt, refresh_attempt)
        )
    )
    run = run_log.runs(
        call_log.append(output.spark.range(1, numPartitions=1).select(inline(calls)))
    ).first()
    output.report(
        **report_fields,
        run_id=run.run_id,
        status=run.status,
        error=load_attempt.error or refresh_attempt.error,
    )
    call_log.compact()
    return run.status


@dataclass(frozen=True)
class _StepAttempt:
    step_name: str
    started_micros: int
    duration_ms: int
    error: Exception | None
    result: DataFrame | None

    def as_call(self, run_id: int) -> Column:
        """Return the call log row as a struct. Start times are used as ids, so a retry is logged as a separate run."""
        return struct(
            lit(self.started_micros).alias("call_id"),
            lit(run_id).alias("run_id"),
            lit(self.step_name).alias("step_name"),
            timestamp_micros(lit(self.started_micros)).alias("started_at"),
            lit(self.duration_ms).alias("duration_ms"),
            lit(500 if self.error else 200).alias("http_status"),
            lit(str(self.error) if self.error else None)
            .cast("string")
            .alias("error_text"),
        )


def _attempt_step(step_name: str, step: Callable[[], DataFrame | None]) -> _StepAttempt:
    start_ns = time.time_ns()
    error = None
    result = None
    try:
        result = step()
    except Exception as exc:
        log.exception("the %s step failed", step_name)
        error = exc
    return _StepAttempt(
        step_name,
        start_ns // 1_000,
        (time.time_ns() - start_ns) // 1_000_000,
        error,
        result,
    )
