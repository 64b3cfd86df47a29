"""Jobs that write the star schema. Each is idempotent when rerun on the same ``output_dir``.

Jobs that start from the existing warehouse copy it to ``output_dir`` on their first run; the input is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.functions import to_select_exprs
from barloom.functions.dates import utc_day
from barloom.operators.feed import Feed
from barloom.operators.periods import DEFAULT_PERIOD
from barloom.operators.requests import create_request, explode_requested_symbols
from barloom.plans.readers import read_companies, read_feed, read_requested_history
from barloom.scaling.concurrency import run_concurrently
from barloom.scaling.numbering import materialize_with_row_ids
from barloom.scaling.scratch import checkpoint
from barloom.sources.inputs import FACT_PARTITION, read_table
from barloom.sources.outputs import Output
from barloom.sources.schemas import PRICES
from barloom.warehouse import dimensions, ticker_history, upkeep
from barloom.warehouse.facts import (
    FACT_KEY,
    MEASURES,
    REPORTED_MEASURES,
    repartition_by_month,
    compute_daily_measures,
)
from barloom.warehouse.request_loads import RequestLoads, get_requested_facts
from barloom.warehouse.store import STAR_TABLES, Warehouse, read_facts


def warehouse_initial_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw feed into an empty warehouse and return its facts.

    Each ticker's first bar of the day becomes the fact, with its indicators. Bars that overflow the decimal
    columns go to ``oversized_bars``. A company's sector, industry and size come from its latest bar.
    """
    output = Output(spark, output_dir, "warehouse_initial_load")
    warehouse = Warehouse(spark, output.folder)
    feed = read_feed(spark, data_dir)
    _load_bars(
        warehouse, feed, materialize_with_row_ids(compute_daily_measures(feed)), output
    )
    return warehouse.named_facts().selectExpr(
        "ticker_symbol",
        "date_key",
        "period_code",
        "fact_id",
        "ticker_key",
        *REPORTED_MEASURES,
    )


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load the raw feed into the existing warehouse and return the inserted facts.

    Existing facts are never updated. ``new_ticker`` and ``new_date`` flag facts that needed a new dimension row.
    """
    output = Output(spark, output_dir, "warehouse_incremental_load")
    warehouse = Warehouse(spark, output.folder)
    feed = read_feed(spark, data_dir)
    daily_measures, _ = run_concurrently(
        spark,
        lambda: materialize_with_row_ids(compute_daily_measures(feed)),
        lambda: warehouse.copy_from(data_dir),
    )
    return _load_bars(warehouse, feed, daily_measures, output).selectExpr(
        "ticker_symbol", "trade_day", "new_ticker", "new_date", *REPORTED_MEASURES
    )


def load_requested_tickers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the vendor's history for every logged request into a warehouse and return its facts.

    Each fact is attributed to the earliest request that could write it. Every requested item gets a ``load_status`` row.
    """
    output = Output(spark, output_dir, "load_requested_tickers")
    _load_requests(read_table(spark, data_dir, "load_requests"), data_dir, output)
    return get_requested_facts(Warehouse(spark, output.folder).named_facts())


def load_tickers(
    spark: SparkSession,
    data_dir: str,
    tickers: str,
    period: str = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract, transform and load one or more comma-separated tickers as of now, and return the status of each."""
    return _load_requests(
        create_request(spark, tickers, period),
        data_dir,
        Output(spark, output_dir, "load_tickers"),
    )


def load_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ``load_requested_tickers``, reporting how many facts each requested item adds or why it fails.

    Nothing is written. Blank and duplicate items are included, so callers can match the report to their input list.
    """
    requests = read_table(spark, data_dir, "load_requests")
    loads = RequestLoads.extract(
        explode_requested_symbols(requests),
        read_requested_history(spark, data_dir, requests),
    )
    return loads.report(requests, loads.candidates())


def fact_corrections_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving corrections, which regular loads ignore, into the fact table.

    Facts that differ from their daily candle are updated with its prices and volume, and missing days are inserted.
    Returns the candles that caused an update or insert.
    """
    warehouse = _copy_warehouse(
        spark,
        data_dir,
        Output(spark, output_dir, "fact_corrections_upsert"),
        *STAR_TABLES,
    )
    feed = read_feed(spark, data_dir)
    return warehouse.apply_corrections(
        feed.candles(), dimensions.get_companies_from_bars(feed.bars)
    ).selectExpr(
        "ticker_symbol AS ticker",
        "trade_day",
        "action",
        "facts_written",
        *PRICES,
        "volume",
    )


def fact_deduplicate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove duplicate facts, which would inflate aggregates.

    Keeps the earliest fact per ticker, date and time key, along with the number of duplicates removed.
    """
    deduplicated = repartition_by_month(
        upkeep.deduplicate_facts(read_facts(spark, data_dir))
    )
    published = Output(spark, output_dir, "fact_deduplicate").publish(
        "fact_stock_prices", deduplicated, FACT_PARTITION
    )
    return published.selectExpr(
        *FACT_KEY, "fact_id", *PRICES, "volume", "created_at", "copies_removed"
    )


def fact_indicator_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute indicators over the full stored history, backfilling the nulls left by short-period loads.

    The whole fact table is rewritten with unchanged keys and prices. Returns the new indicators.
    """
    facts = read_facts(spark, data_dir)
    dimension_tables = [
        read_table(spark, data_dir, name)
        for name in ("dim_ticker", "dim_date", "dim_time")
    ]
    indicators = checkpoint(
        upkeep.compute_indicators_from_history(facts, *dimension_tables)
    )
    warehouse = Warehouse(
        spark, Output(spark, output_dir, "fact_indicator_backfill").folder
    )
    warehouse.facts.replace(
        repartition_by_month(upkeep.with_backfill(facts, indicators))
    )
    return indicators


def dim_ticker_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ensure that each ticker in the feed has a surrogate key before its facts are loaded.

    New tickers take their attributes from the latest profile, or defaults. Returns each feed ticker's dimension row.
    """
    table = _copy_warehouse(
        spark, data_dir, Output(spark, output_dir, "dim_ticker_register"), "dim_ticker"
    ).tickers
    existing = table.read()
    symbols = checkpoint(
        read_feed(spark, data_dir).bars.selectExpr("ticker AS ticker_symbol").distinct()
    )
    companies = dimensions.get_companies_from_profiles(
        read_table(spark, data_dir, "vendor_profiles")
    )
    max_key = dimensions.get_max_key(existing, "ticker_key")
    inserted = table.append(
        dimensions.build_new_tickers(
            dimensions.find_unregistered_symbols(symbols, existing), max_key, companies
        )
    )
    matched = dimensions.get_current_tickers(existing).join(
        symbols, "ticker_symbol", "left_semi"
    )
    return dimensions.union_with_flag(matched, inserted).selectExpr(
        "ticker_symbol",
        "ticker_key",
        "is_new",
        *ticker_history.TRACKED_COLUMNS,
        "version_no",
    )


def dim_date_extend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the feed's new dates to the date dimension and return all dates with their calendar attributes."""
    table = _copy_warehouse(
        spark, data_dir, Output(spark, output_dir, "dim_date_extend"), "dim_date"
    ).dates
    existing = table.read()
    feed_dates = read_feed(spark, data_dir).bars.selectExpr(
        f"{utc_day('bar_time')} AS full_date"
    )
    inserted = table.append(
        dimensions.with_calendar(dimensions.build_new_dates(feed_dates, existing))
    )
    all_dates = dimensions.with_calendar(
        dimensions.union_with_flag(dimensions.get_date_keys(existing), inserted)
    )
    return all_dates.selectExpr("* EXCEPT (is_new)", "is_new")


def dim_time_extend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the time slots needed by requests and intraday bars, and return all slots with their trading session."""
    table = _copy_warehouse(
        spark, data_dir, Output(spark, output_dir, "dim_time_extend"), "dim_time"
    ).times
    existing = table.read()
    requested = dimensions.with_closing_time(
        explode_requested_symbols(read_table(spark, data_dir, "load_requests"))
    )
    slots = requested.select(*dimensions.TIME_SLOT_COLUMNS).union(
        dimensions.get_intraday_slots(read_feed(spark, data_dir).bars)
    )
    new_slots = dimensions.build_new_times(
        slots, existing, dimensions.get_max_key(existing, "time_key")
    )
    inserted = table.append(dimensions.with_session(new_slots))
    all_slots = dimensions.with_session(
        dimensions.union_with_flag(dimensions.get_time_keys(existing), inserted)
    )
    return all_slots.selectExpr("* EXCEPT (is_new)", "is_new")


def ticker_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge changes to a company's name, sector, industry or size into ``dim_ticker`` as SCD Type 2 history.

    Each change in the vendor's profiles closes one version and opens the next. Returns those rows.
    """
    table = Warehouse(
        spark, Output(spark, output_dir, "ticker_history_merge").folder
    ).tickers
    existing = (
        table.read() if table.exists() else read_table(spark, data_dir, "dim_ticker")
    )
    changes = checkpoint(
        ticker_history.compute_scd2_changes(
            existing, read_table(spark, data_dir, "vendor_profiles")
        )
    )
    table.replace(ticker_history.apply_changes(existing, changes))
    return changes.selectExpr(
        "ticker_symbol",
        "version_no",
        "change",
        "ticker_key",
        *ticker_history.TRACKED_COLUMNS,
        *ticker_history.VALIDITY_COLUMNS,
    )


def warehouse_history_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair the issues that ``ticker_history_audit`` finds, and re-key each fact to the version valid on its date.

    Versions with the same start date are merged, and each ends where the next begins. No facts are added or dropped.
    Returns the remaining versions with their counts of merged rows and assigned facts.
    """
    output = Output(spark, output_dir, "warehouse_history_repair")
    versions = _copy_warehouse(
        spark, data_dir, output, "fact_stock_prices", "dim_ticker", "dim_date"
    ).repair_history()
    return versions.select(
        "ticker_key",
        "ticker_symbol",
        "version_no",
        *ticker_history.VALIDITY_COLUMNS,
        "rows_merged",
        "facts",
        "facts_moved",
    )


def _copy_warehouse(
    spark: SparkSession, data_dir: str, output: Output, *table_names: str
) -> Warehouse:
    warehouse = Warehouse(spark, output.folder)
    warehouse.copy_from(data_dir, table_names)
    return warehouse


def _load_bars(
    warehouse: Warehouse, feed: Feed, daily_measures: DataFrame, output: Output
) -> DataFrame:
    """Load the materialized output of ``compute_daily_measures``, quarantining rows that overflow the decimal columns."""
    alias_exprs = to_select_exprs(
        ticker_symbol="ticker", period_code=f"'{DEFAULT_PERIOD}'", source_id="record_id"
    )
    candidates = daily_measures.filter("fits").selectExpr(
        *alias_exprs, "trade_day", *MEASURES, "_part", "_serial"
    )
    inserted, _ = run_concurrently(
        output.spark,
        lambda: warehouse.load(
            candidates, dimensions.get_companies_from_bars(feed.bars)
        ),
        lambda: output.publish(
            "oversized_bars",
            daily_measures.filter("NOT fits").drop("fits", "_part", "_serial"),
        ),
    )
    return inserted


def _load_requests(requests: DataFrame, data_dir: str, output: Output) -> DataFrame:
    loads = RequestLoads.extract(
        explode_requested_symbols(requests),
        read_requested_history(output.spark, data_dir, requests),
    )
    inserted = Warehouse(output.spark, output.folder).load(
        loads.candidates(), read_companies(output.spark, data_dir)
    )
    return output.publish("load_status", loads.report(requests, inserted))
