"""Jobs that read the star schema: reports and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.errors import TickerNotFoundError
from barloom.sources.inputs import read_table
from barloom.warehouse import dimensions, reports, ticker_history, upkeep
from barloom.warehouse.facts import FACT_INDICATORS
from barloom.warehouse.star import join_dates, join_tickers
from barloom.warehouse.store import read_facts


def latest_facts(
    spark: SparkSession,
    data_dir: str,
    ticker: str | None = None,
    limit: int = 100,
    indicators: bool = False,
) -> DataFrame:
    """Return the latest price facts, newest first, optionally filtered by ``ticker`` (case-insensitive).

    Only facts with a ticker's current key are included. Raises ``TickerNotFoundError`` for an unknown ticker.
    """
    facts = read_facts(spark, data_dir)
    tickers = read_table(spark, data_dir, "dim_ticker")
    if ticker is not None:
        symbol = ticker.strip().upper()
        tickers = tickers.filter(col("ticker_symbol") == symbol)
        current_version = (
            dimensions.get_current_tickers(tickers).select("ticker_key").first()
        )
        if current_version is None:
            raise TickerNotFoundError(f"Ticker not found: {symbol}")
        facts = facts.filter(col("ticker_key") == current_version.ticker_key)
    latest_df = reports.get_latest_facts(facts, tickers, limit)
    return latest_df if indicators else latest_df.drop(*FACT_INDICATORS)


def warehouse_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts, current tickers and days in a single row, to check that data is being loaded."""
    return reports.size(*_read_star_tables(spark, data_dir))


def star_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume, traded value and return by period, sector, year and quarter.

    ``depth`` ranges from 0 (period total) to 3 (quarter) and distinguishes a subtotal from a null sector.
    """
    return reports.rollup(
        *_read_star_tables(spark, data_dir), read_table(spark, data_dir, "dim_time")
    )


def approx_warehouse_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate warehouse coverage as distinct tickers and ticker-days per month, per year and overall.

    The distinct counts come from sketches and are accurate to about 1%.
    """
    return reports.estimate_coverage(*_read_star_tables(spark, data_dir))


def facts_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to the ticker version effective on its date, to avoid look-ahead bias in backtests.

    ``key_differs`` flags facts whose stored key references a different version.
    """
    facts, tickers, dates = _read_star_tables(spark, data_dir)
    joined_facts = join_tickers(
        join_dates(facts.select("fact_id", "ticker_key", "date_key"), dates), tickers
    )
    return ticker_history.with_effective_version(
        joined_facts, tickers, dates
    ).selectExpr(
        "fact_id",
        "ticker_symbol",
        "full_date",
        "version.ticker_key AS valid_key",
        "version.version_no",
        "version.sector",
        "version.industry",
        "version.market_cap",
        "(version.ticker_key <> ticker_key) IS TRUE AS key_differs",
    )


def fact_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan facts that joins would silently drop: one row per fact and unmatched foreign key."""
    return upkeep.find_orphan_keys(
        *_read_star_tables(spark, data_dir), read_table(spark, data_dir, "dim_time")
    )


def ticker_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each symbol's versions have no overlaps, no gaps and exactly one current row.

    One row per symbol. Point-in-time lookups are ambiguous where ``is_sound`` is false.
    """
    return ticker_history.audit_versions(read_table(spark, data_dir, "dim_ticker"))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's stored history, which distort its rolling indicators.

    One row per gap. Trading days are defined by the date dimension.
    """
    return upkeep.find_gaps(*_read_star_tables(spark, data_dir))


def stale_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tickers whose stored history lags the vendor's, with the period needed to backfill each."""
    return upkeep.find_stale_symbols(
        read_table(spark, data_dir, "vendor_history"),
        *_read_star_tables(spark, data_dir),
    )


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile warehouse and vendor data, counting the days per symbol that match, differ or exist on one side."""
    return upkeep.reconcile(
        read_table(spark, data_dir, "vendor_history"),
        *_read_star_tables(spark, data_dir),
    )


def _read_star_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("fact_stock_prices", "dim_ticker", "dim_date")
    ]
