"""Read and write the star schema warehouse.

Every operation writes dimensions first and facts last, each in one atomic commit. An interrupted load leaves
at most some unreferenced dimension rows. Loads are idempotent, so a rerun completes without duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col

from barloom.functions import to_agg_columns, to_select_exprs, to_column_map
from barloom.functions.dates import date_key
from barloom.operators.periods import DEFAULT_PERIOD
from barloom.scaling.concurrency import run_concurrently
from barloom.scaling.joins import broadcast_if_small, fits_broadcast, lookup_join
from barloom.scaling.numbering import materialize_with_row_ids, number_rows
from barloom.scaling.scratch import checkpoint, to_local_relation
from barloom.sources.inputs import FACT_PARTITION, read_table
from barloom.sources.schemas import SCHEMAS, to_ddl
from barloom.sources.tables import Table, replace_tables
from barloom.warehouse import dimensions, repair
from barloom.warehouse.facts import (
    FACT_INDICATORS,
    FACT_KEY,
    OHLCV_COLUMNS,
    PRICES_IN_RANGE,
    repartition_by_month,
    with_partition,
    with_stored_types,
)
from barloom.warehouse.star import join_dates, join_tickers, join_times

STAR_TABLES = ("fact_stock_prices", "dim_ticker", "dim_date", "dim_time")

_CALENDAR_SCHEMA = (
    "year int, quarter int, month int, day int, day_of_week int, day_name string, month_name string, "
    "is_weekend boolean, is_holiday boolean"
)
# source_id identifies the raw record or request that produced the fact.
_FACT_SCHEMA = (
    f"{SCHEMAS['fact_stock_prices']}, {to_ddl(FACT_INDICATORS)}, source_id bigint"
)
_SURROGATE_KEYS = ["fact_id", "ticker_key", "time_key"]


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table with its indicator and source columns, filling missing ones with null."""
    return read_table(spark, data_dir, "fact_stock_prices", _FACT_SCHEMA)


@dataclass(frozen=True)
class _DimensionKeys:
    """Dimension key lookups for one load, with flags for the keys that the load created."""

    tickers: DataFrame
    tickers_are_small: bool
    dates: DataFrame
    month_by_date_key: dict[int, int]
    times: DataFrame

    @property
    def months(self) -> list[int]:
        """The monthly fact partitions affected by the load."""
        return sorted(set(self.month_by_date_key.values()))

    @property
    def has_date(self) -> str:
        """A predicate on the load's dates, pushed down to the scan to skip other dates in the same partitions."""
        return f"date_key IN ({', '.join(map(str, self.month_by_date_key)) or 'NULL'})"

    def add_keys(self, df: DataFrame) -> DataFrame:
        return self._join(df, "ticker_symbol", "trade_day", "period_code")

    def add_names(self, facts: DataFrame) -> DataFrame:
        return self._join(facts, *FACT_KEY)

    def _join(
        self, df: DataFrame, ticker_col: str, date_col: str, time_col: str
    ) -> DataFrame:
        """Join the key lookups. Dates and times are broadcast because the calendar and period codes limit their size."""
        with_ticker = lookup_join(
            df, self.tickers, [ticker_col], "inner", self.tickers_are_small
        )
        return with_ticker.join(broadcast(self.dates), date_col).join(
            broadcast(self.times), time_col
        )


class Warehouse:
    """The four star schema tables under one directory. A write fails if it overlaps with a concurrent write."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.tickers = Table(spark, f"{folder}/dim_ticker", SCHEMAS["dim_ticker"])
        self.dates = Table(
            spark, f"{folder}/dim_date", f"{SCHEMAS['dim_date']}, {_CALENDAR_SCHEMA}"
        )
        self.times = Table(
            spark,
            f"{folder}/dim_time",
            f"{SCHEMAS['dim_time']}, trading_session string",
        )
        self.facts = Table(
            spark,
            f"{folder}/fact_stock_prices",
            f"{_FACT_SCHEMA}, {FACT_PARTITION} int",
            partition_by=FACT_PARTITION,
            sort_by=(FACT_PARTITION, "date_key"),
        )
        # A single row of surrogate key high-water marks, so loads don't have to scan the fact table for them.
        self._serials = Table(
            spark,
            f"{folder}/fact_serials",
            to_ddl(dict.fromkeys(_SURROGATE_KEYS, "bigint")),
        )

    def copy_from(
        self, data_dir: str, table_names: Sequence[str] = STAR_TABLES
    ) -> None:
        """Copy star schema tables from ``data_dir``, skipping any that already exist in this warehouse."""
        read_source = partial(read_table, self.spark, data_dir)
        copy_specs = {
            "fact_stock_prices": (
                self.facts,
                lambda: repartition_by_month(read_facts(self.spark, data_dir)),
            ),
            "dim_ticker": (self.tickers, lambda: read_source("dim_ticker")),
            "dim_date": (
                self.dates,
                lambda: dimensions.with_calendar(read_source("dim_date")),
            ),
            "dim_time": (
                self.times,
                lambda: dimensions.with_session(read_source("dim_time")),
            ),
        }

        def copy_table(name: str) -> None:
            table, load_source = copy_specs[name]
            if not table.exists():
                table.replace(load_source())

        run_concurrently(
            self.spark, *(partial(copy_table, name) for name in table_names)
        )

    def named_facts(self, condition: str = "true") -> DataFrame:
        """Return the facts matching ``condition``, with their ``ticker_symbol``, ``trade_day`` and ``period_code``."""
        facts = join_times(
            join_dates(self.facts.read().filter(condition), self.dates.read()),
            self.times.read(),
        )
        return join_tickers(facts, self.tickers.read()).withColumnRenamed(
            "full_date", "trade_day"
        )

    def load(
        self, candidates: DataFrame, companies: DataFrame | None = None
    ) -> DataFrame:
        """Insert the candidates that don't exist yet (first write wins) and return the inserted facts.

        Candidates must be unique by ``ticker_symbol``, ``trade_day`` and ``period_code`` and have in-range
        measures. The result retains those natural keys, and ``new_ticker`` and ``new_date`` flag new dimension
        rows. ``companies`` supplies the attributes of any new tickers.
        """
        facts, dim_keys = self._as_facts(candidates, companies)
        # An existing fact whose key had no dimension row is an orphan and must not be treated as a duplicate.
        existing_keys = (
            self._facts_of(dim_keys.months)
            .filter(dim_keys.has_date)
            .selectExpr(*FACT_KEY, "false AS _needs_new_row")
        )
        flagged_facts = facts.withColumns(
            to_column_map(_needs_new_row="new_ticker OR new_date OR new_time")
        )
        new_facts = flagged_facts.join(
            existing_keys.distinct(), existing_keys.columns, "left_anti"
        )
        return dim_keys.add_names(
            self.facts.append(repartition_by_month(with_stored_types(new_facts)))
        )

    def apply_corrections(
        self, candles: DataFrame, companies: DataFrame | None = None
    ) -> DataFrame:
        """Upsert daily candles into the default-period facts.

        Returns the candles that caused an update or insert, with their ``action`` and ``facts_written`` count.
        Only the affected monthly partitions are rewritten, all in one commit.
        """
        join_keys = ["ticker_symbol", "trade_day"]
        ohlcv_struct = f"struct({', '.join(OHLCV_COLUMNS)})"
        valid_candles = with_stored_types(candles.filter(PRICES_IN_RANGE))
        corrections = checkpoint(
            valid_candles.selectExpr(
                "ticker AS ticker_symbol", "trade_day", f"{ohlcv_struct} AS corrected"
            )
        )
        existing = self.named_facts().filter(f"period_code = '{DEFAULT_PERIOD}'")
        matched = checkpoint(
            lookup_join(existing, corrections, join_keys, "inner").selectExpr(
                *join_keys,
                "fact_id",
                FACT_PARTITION,
                f"nullif(corrected, {ohlcv_struct}) AS corrected",
            )
        )
        updates = matched.filter("corrected IS NOT NULL")
        unmatched = corrections.join(
            matched.select(*join_keys).distinct(), join_keys, "left_anti"
        )
        candidates = unmatched.selectExpr(
            *join_keys, "corrected.*", f"'{DEFAULT_PERIOD}' AS period_code"
        )
        inserts, dim_keys = self._as_facts(candidates, companies)

        updated_months = [
            month for (month,) in updates.select(FACT_PARTITION).distinct().collect()
        ]
        merged = (
            self._facts_of([*dim_keys.months, *updated_months])
            .join(
                broadcast_if_small(updates.select("fact_id", "corrected")),
                "fact_id",
                "left",
            )
            .withColumns(
                to_column_map(
                    **{
                        name: f"coalesce(corrected.{name}, {name})"
                        for name in OHLCV_COLUMNS
                    }
                )
            )
        )
        self.facts.replace_partitions(
            repartition_by_month(merged.unionByName(inserts, allowMissingColumns=True))
        )
        changes = updates.selectExpr(
            *join_keys, "'updated' AS action", "corrected.*"
        ).union(inserts.selectExpr(*join_keys, "'inserted' AS action", *OHLCV_COLUMNS))
        return changes.groupBy(*changes.columns).agg(
            *to_agg_columns(facts_written="count(*)")
        )

    def replace_versions(self, versions: DataFrame) -> None:
        """Replace the full history of each symbol in ``versions``, in one commit.

        A version with the same symbol and effective date keeps its existing surrogate key. Keys are never reused.
        """
        join_keys = ["ticker_symbol", "effective_date"]
        existing = self.tickers.read()
        max_keys = self._used_serials()
        existing_keys = existing.groupBy(*join_keys).agg(
            *to_agg_columns(ticker_key="min(ticker_key)", created_at="min(created_at)")
        )
        joined = checkpoint(versions.join(existing_keys, join_keys, "left"))
        max_key = max(
            max_keys.ticker_key, dimensions.get_max_key(existing, "ticker_key")
        )
        new_versions = joined.filter("ticker_key IS NULL").withColumns(
            to_column_map(created_at="current_timestamp()")
        )
        inserts, insert_count = number_rows(new_versions, "ticker_key", max_key + 1)
        self._reserve(max_keys, ticker_key=max_key + insert_count)
        self.tickers.key = ("ticker_symbol",)
        self.tickers.append(
            joined.filter("ticker_key IS NOT NULL").unionByName(inserts)
        )

    def repair_history(self) -> DataFrame:
        """Repair the ticker dimension and rekey each fact to the version effective on its date.

        Returns the versions with their counts. Neither table is committed until both are written. Facts are
        committed first because their new keys already exist in the dimension.
        """
        tickers = self.tickers.read()
        facts = self.facts.read()
        versions = checkpoint(repair.repair_versions(tickers))
        resolved_facts = repair.with_corrected_ticker_key(
            facts, tickers, versions, self.dates.read()
        )
        counts = checkpoint(repair.with_fact_counts(versions, resolved_facts))
        if not counts.filter("is_changed OR rows_merged + facts_moved > 0").isEmpty():
            rekeyed_facts = resolved_facts.withColumns(
                to_column_map(ticker_key="right_key")
            )
            replace_tables(
                (self.facts, repartition_by_month(rekeyed_facts)),
                (self.tickers, versions),
            )
        return counts

    def compact(self) -> None:
        """Compact the small files left by incremental loads."""
        for table in (self.tickers, self.dates, self.times, self.facts):
            table.compact()

    def _facts_of(self, months: list[int]) -> DataFrame:
        return self.facts.read().filter(col(FACT_PARTITION).isin(months))

    def _as_facts(
        self, candidates: DataFrame, companies: DataFrame | None
    ) -> tuple[DataFrame, _DimensionKeys]:
        """Assign new fact IDs to the candidates and resolve their dimension keys, inserting missing dimension rows."""
        max_keys, materialized = run_concurrently(
            self.spark, self._used_serials, lambda: materialize_with_row_ids(candidates)
        )

        def assign_fact_ids() -> DataFrame:
            numbered, row_count = number_rows(
                materialized, "fact_id", max_keys.fact_id + 1
            )
            self._reserve(max_keys, fact_id=max_keys.fact_id + row_count)
            return numbered

        tickers, dates, times, numbered = run_concurrently(
            self.spark,
            lambda: self._ticker_keys(materialized, max_keys.ticker_key, companies),
            lambda: self._date_keys(materialized),
            lambda: self._time_keys(materialized, max_keys.time_key),
            assign_fact_ids,
        )
        dim_keys = _DimensionKeys(*tickers, *dates, times)
        return (
            with_partition(dim_keys.add_keys(numbered)).withColumns(
                to_column_map(created_at="current_timestamp()")
            ),
            dim_keys,
        )

    def _used_serials(self) -> Row:
        """Return the key high-water marks. Orphaned facts are included so that new dimension rows never match them."""
        source = self._serials if self._serials.exists() else self.facts
        return (
            source.read()
            .selectExpr(
                *(f"coalesce(max({name}), 0) AS {name}" for name in _SURROGATE_KEYS)
            )
            .first()
        )

    def _reserve(self, max_keys: Row, **new_max_keys: int) -> None:
        self._serials.replace(
            self.spark.range(1, numPartitions=1).selectExpr(
                *to_select_exprs(**max_keys.asDict() | new_max_keys)
            )
        )

    def _ticker_keys(
        self, candidates: DataFrame, max_used_key: int, companies: DataFrame | None
    ) -> tuple[DataFrame, bool]:
        existing = self.tickers.read()
        new_symbols = checkpoint(
            dimensions.find_unregistered_symbols(candidates, existing)
        )
        inserted = existing.limit(0)
        if not new_symbols.isEmpty():
            max_key = max(max_used_key, dimensions.get_max_key(existing, "ticker_key"))
            inserted = self.tickers.append(
                dimensions.build_new_tickers(new_symbols, max_key, companies)
            )
        current_keys = dimensions.get_current_tickers(existing).select(
            "ticker_symbol", "ticker_key"
        )
        keys = dimensions.union_with_flag(current_keys, inserted, "new_ticker")
        return keys, fits_broadcast(keys)

    def _date_keys(self, candidates: DataFrame) -> tuple[DataFrame, dict[int, int]]:
        """Get or create date keys and map them to partitions. With one row per day, the lookup fits in memory."""
        trade_dates = candidates.selectExpr("trade_day AS full_date").distinct()
        keys = to_local_relation(
            trade_dates.join(
                dimensions.get_date_keys(self.dates.read()), "full_date", "left"
            )
        ).selectExpr(
            "full_date",
            f"coalesce(date_key, {date_key('full_date')}) AS date_key",
            "date_key IS NULL AS new_date",
        )
        if not keys.filter("new_date").isEmpty():
            self.dates.append(
                dimensions.with_calendar(keys.filter("new_date")).coalesce(1)
            )
        month_by_date_key = dict(
            with_partition(keys).select("date_key", FACT_PARTITION).collect()
        )
        return keys.withColumnRenamed("full_date", "trade_day"), month_by_date_key

    def _time_keys(self, candidates: DataFrame, max_used_key: int) -> DataFrame:
        """Get or create time keys. The period codes limit the number of time slots, so the lookup fits in memory."""
        existing = self.times.read()
        slot_cols = dimensions.TIME_SLOT_COLUMNS
        slots = dimensions.with_closing_time(candidates).select(*slot_cols).distinct()
        keys = to_local_relation(
            slots.join(dimensions.get_time_keys(existing), slot_cols, "left")
        )
        inserted = existing.limit(0)
        if not keys.filter("time_key IS NULL").isEmpty():
            max_key = max(max_used_key, dimensions.get_max_key(existing, "time_key"))
            inserted = self.times.append(
                dimensions.with_session(
                    dimensions.build_new_times(keys, existing, max_key)
                )
            )
        return dimensions.union_with_flag(
            keys.filter("time_key IS NOT NULL"), inserted, "new_time"
        )
