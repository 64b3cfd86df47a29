"""Builders for small test input tables. All tickers, companies and prices are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barloom.operators.feed import Feed
from barloom.sources.schemas import SCHEMAS

FIRST_DAY = date(2024, 1, 1)
NOON = datetime(2024, 6, 1, 12, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "decimal(12,4)": pa.decimal128(12, 4),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is an input table name or a DDL string. Missing dict keys become nulls."""
    fields = [column.split() for column in SCHEMAS.get(schema, schema).split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_input_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def bar(
    ticker: str | None = "AAA",
    offset: int = 0,
    close: float = 10.0,
    opening: float = 10.0,
    **fields,
) -> dict:
    """Build a raw bar with valid defaults, which ``fields`` can override."""
    return {
        "received_at": NOON,
        "ticker": ticker,
        "bar_date": day(offset).isoformat(),
        "open_price": opening,
        "high_price": max(opening, close),
        "low_price": min(opening, close),
        "close_price": close,
        "volume": 100,
        **fields,
    }


def bars(ticker: str, closes: Sequence[float], **fields) -> list[dict]:
    return [
        bar(ticker, offset, float(close), **fields)
        for offset, close in enumerate(closes)
    ]


def with_record_ids(records: Iterable[dict]) -> list[dict]:
    return [
        {"record_id": record_id, **record}
        for record_id, record in enumerate(records, 1)
    ]


def make_feed(spark: SparkSession, records: Iterable[dict]) -> Feed:
    return Feed(make_df(spark, "raw_bars", with_record_ids(records)))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(row.values()) for row in sorted_table.to_pylist()]
