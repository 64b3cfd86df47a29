"""Streaming load of raw bars into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.functions import to_column_map
from barloom.functions.dates import utc_day
from barloom.operators.bar_metrics import with_daily_return
from barloom.operators.cleaning import clean, get_rejected_records
from barloom.operators.periods import DEFAULT_PERIOD
from barloom.scaling.concurrency import run_concurrently
from barloom.scaling.numbering import first_per_key
from barloom.sources.outputs import Output
from barloom.sources.schemas import SCHEMAS
from barloom.sources.tables import Table
from barloom.streaming.runner import ON_DEMAND, Schedule, run_in_order
from barloom.warehouse.dimensions import get_companies_from_bars
from barloom.warehouse.facts import BAR_IN_RANGE, OHLCV_COLUMNS
from barloom.warehouse.store import Warehouse


def stream_fact_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schedule: Schedule = ON_DEMAND,
) -> DataFrame:
    """Stream raw bars into the warehouse, keeping it within one micro-batch of the feed.

    The first valid bar to arrive for each ticker and day is loaded as the fact. Invalid and out-of-range records
    go to the ``quarantine`` table.
    """
    output = Output(spark, output_dir, "stream_fact_load")
    run_in_order(data_dir, "raw_bars", "record_id", load_batch, output, schedule)
    facts = Warehouse(spark, output.folder).named_facts()
    return facts.selectExpr(
        "ticker_symbol",
        "trade_day",
        "source_id AS record_id",
        *OHLCV_COLUMNS,
        "double(daily_return) AS daily_return",
    )


def get_quarantine_table(output: Output) -> Table:
    """Return the table of raw records that are invalid or overflow the decimal types, with the rejection reason."""
    return Table(
        output.spark, output.path("quarantine"), f"{SCHEMAS['raw_bars']}, reason string"
    )


def load_batch(records: DataFrame, batch_no: str, output: Output) -> None:
    """Load one micro-batch idempotently: a replay skips existing facts and an already committed quarantine write."""
    bars = with_daily_return(
        clean(records.selectExpr("*", "struct(*) AS raw"), ("record_id", "raw"))
    )
    out_of_range_df = bars.filter(f"NOT ({BAR_IN_RANGE})").selectExpr(
        "raw.*", "'does_not_fit' AS reason"
    )
    in_range_df = bars.filter(BAR_IN_RANGE).withColumns(
        to_column_map(trade_day=utc_day("bar_time"))
    )
    candidates = first_per_key(
        in_range_df, ["ticker", "trade_day"], "record_id"
    ).selectExpr(
        "ticker AS ticker_symbol",
        "trade_day",
        f"'{DEFAULT_PERIOD}' AS period_code",
        "record_id AS source_id",
        *OHLCV_COLUMNS,
        "nullif(daily_return, 0D) AS daily_return",
    )
    warehouse = Warehouse(output.spark, output.folder)
    quarantine_table = get_quarantine_table(output)
    run_concurrently(
        output.spark,
        lambda: warehouse.load(candidates, get_companies_from_bars(bars)),
        lambda: quarantine_table.append(
            get_rejected_records(records).unionByName(out_of_range_df),
            once_as=f"batch{batch_no}",
        ),
    )
    warehouse.compact()
    quarantine_table.compact()
