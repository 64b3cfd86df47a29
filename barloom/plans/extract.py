"""Jobs that extract requested data from the vendor's history and profile tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import extraction, periods, requests
from barloom.plans.readers import read_vendor_tables
from barloom.scaling.concurrency import run_concurrently
from barloom.scaling.scratch import checkpoint
from barloom.sources.inputs import read_table
from barloom.sources.outputs import Output
from barloom.sources.schemas import COMPANY_FIELDS


def request_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the request log into one work item per request and ticker.

    Tickers are trimmed and deduplicated, and blanks are dropped. Unknown periods fall back to the default and
    missing batch ids are generated, so downstream steps never receive a malformed request.
    """
    return _read_work_items(spark, data_dir).selectExpr(
        "request_id",
        "ticker",
        "list_position",
        "requested_at",
        "period_code",
        "batch_id",
        "batch_generated",
    )


def period_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range and quote count of each symbol's ``1d`` to ``5y`` periods.

    Returns one row per symbol and period. This exposes low coverage, such as a five-year chart with three weeks of data.
    """
    return periods.compute_period_extents(read_table(spark, data_dir, "vendor_history"))


def extract_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the request log against the vendor's tables and write the point-in-time results to ``landing``.

    Returns one unvalidated row per request, ticker and quote, with the company profile as of the request time.
    Tickers without history go to the ``errors`` table and do not block the others.
    """
    return _write_to_landing(
        _read_work_items(spark, data_dir),
        data_dir,
        Output(spark, output_dir, "extract_batch"),
    ).drop("batch_id")


def extract_tickers(
    spark: SparkSession,
    data_dir: str,
    tickers: str,
    period: str = periods.DEFAULT_PERIOD,
    batch_id: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the current price history and company fields of the comma-separated ``tickers`` to ``landing``."""
    work_items = requests.build_work_items(
        requests.create_request(spark, tickers, period, batch_id)
    )
    return _write_to_landing(
        work_items, data_dir, Output(spark, output_dir, "extract_tickers")
    )


def extract_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requested tickers that returned no data, usually because of a typo or a delisting.

    Returns one row per request and ticker that had no quote as of the request date.
    """
    history = read_table(spark, data_dir, "vendor_history")
    return extraction.find_missing_tickers(
        _read_work_items(spark, data_dir), history
    ).drop("batch_id")


def extract_history(
    spark: SparkSession,
    data_dir: str,
    period: str = periods.DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the latest period of raw quotes for all symbols to the ``history`` table.

    Vendor values are passed through unchanged, for consumers that run their own validation.
    """
    periods.validate_period(period)
    quotes = extraction.get_latest_history(
        read_table(spark, data_dir, "vendor_history"), period
    )
    return Output(spark, output_dir, "extract_history").publish("history", quotes)


def extract_company_info(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest company profile for each symbol to the ``companies`` table.

    All fields come from the latest snapshot, so they reflect a single point in time.
    """
    latest_profiles = extraction.get_latest_profiles(
        read_table(spark, data_dir, "vendor_profiles")
    )
    companies = latest_profiles.selectExpr(
        "symbol AS ticker", "fetched_at", *COMPANY_FIELDS
    )
    return Output(spark, output_dir, "extract_company_info").publish(
        "companies", companies
    )


def approx_top_requests(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Rank ticker and period combinations by request count, to decide which charts to precompute.

    Tickers are deduplicated case-insensitively within each request.
    """
    return requests.get_most_requested(
        read_table(spark, data_dir, "load_requests"), limit
    )


def _read_work_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.build_work_items(read_table(spark, data_dir, "load_requests"))


def _write_to_landing(
    work_items: DataFrame, data_dir: str, output: Output
) -> DataFrame:
    spark, work_items = output.spark, checkpoint(work_items)
    history, profiles = read_vendor_tables(spark, data_dir, work_items)
    landing_records, _ = run_concurrently(
        spark,
        lambda: output.publish(
            "landing",
            extraction.extract_records(work_items, history, profiles).drop(
                "list_position"
            ),
        ),
        lambda: output.publish(
            "errors", extraction.find_missing_tickers(work_items, history)
        ),
    )
    return landing_records
