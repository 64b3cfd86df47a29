"""Reports on the star schema: latest prices, row counts, rollups and coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from barloom.functions import to_agg_columns, to_select_exprs, to_column_map
from barloom.functions.numbers import percent_change
from barloom.scaling.numbering import top_per_key
from barloom.sources.schemas import PRICES
from barloom.warehouse.dimensions import get_current_tickers
from barloom.warehouse.facts import FACT_INDICATORS
from barloom.warehouse.star import join_dates, join_tickers, join_times

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def get_latest_facts(facts: DataFrame, tickers: DataFrame, limit: int) -> DataFrame:
    """Return the latest facts for each symbol's current key. A stored price of 0 means missing and becomes null."""
    current_facts = join_tickers(facts, get_current_tickers(tickers))
    return top_per_key(
        current_facts, ["ticker_symbol"], "date_key DESC, fact_id", limit, "recency"
    ).selectExpr(
        "ticker_symbol",
        "recency",
        "fact_id",
        "date_key",
        *(f"nullif({price}, 0) AS {price}" for price in PRICES),
        "volume",
        *FACT_INDICATORS,
        "count(*) OVER (PARTITION BY ticker_symbol) AS total_records",
    )


def size(facts: DataFrame, tickers: DataFrame, dates: DataFrame) -> DataFrame:
    """Return a single row with the counts of facts, current ticker rows and dates."""
    dfs_by_metric = {
        "total_price_records": facts,
        "active_tickers": tickers.filter("is_current"),
        "date_range": dates,
    }
    counts = [
        df.selectExpr(f"'{name}' AS measure", "count(*) AS size")
        for name, df in dfs_by_metric.items()
    ]
    total_exprs = {
        name: f"sum(size) FILTER (WHERE measure = '{name}')" for name in dfs_by_metric
    }
    return reduce(DataFrame.union, counts).selectExpr(
        *to_select_exprs(**total_exprs, last_updated="current_timestamp()")
    )


def rollup(
    facts: DataFrame, tickers: DataFrame, dates: DataFrame, times: DataFrame
) -> DataFrame:
    """Aggregate facts by period code, sector, year and quarter, with subtotals at each level.

    Facts are pre-aggregated per ticker, period code and quarter, so the ticker dimension join, the four
    grouping levels and the distinct count only process the aggregated rows.
    """
    return_expr = f"IF(open_price > 0, {percent_change('double(close_price)', 'double(open_price)')}, NULL)"
    quarterly_totals = (
        join_times(join_dates(facts, dates), times)
        .withColumns(
            to_column_map(
                year="year(full_date)", quarter="quarter(full_date)", move=return_expr
            )
        )
        .groupBy("ticker_key", "period_code", "year", "quarter")
        .agg(
            *to_agg_columns(
                facts="count(*)",
                volume="sum(CAST(volume AS DECIMAL(19, 0)))",
                value="sum(double(close_price) * volume)",
                moves="count(move)",
                move="sum(move)",
            )
        )
    )
    return (
        join_tickers(quarterly_totals, tickers, "sector")
        .rollup("period_code", "sector", "year", "quarter")
        .agg(
            *to_agg_columns(
                depth="3 - bit_count(grouping_id())",
                facts="sum(facts)",
                tickers="count(DISTINCT ticker_symbol)",
                total_volume="try_cast(sum(volume) AS BIGINT)",
                traded_value="sum(value)",
                avg_return="try_divide(sum(move), sum(moves))",
            )
        )
        .filter("depth >= 0")
        .selectExpr("period_code", "depth", "* EXCEPT (period_code, depth)")
    )


def estimate_coverage(
    facts: DataFrame, tickers: DataFrame, dates: DataFrame
) -> DataFrame:
    """Estimate distinct tickers and ticker-days per month, per year and overall by merging monthly HLL sketches."""
    monthly_sketches = (
        join_tickers(join_dates(facts, dates), tickers)
        .withColumns(to_column_map(month="trunc(full_date, 'month')"))
        .groupBy("month")
        .agg(
            *to_agg_columns(
                facts="count(*)",
                tickers=f"hll_sketch_agg(xxhash64(ticker_symbol), {_SKETCH_BITS})",
                ticker_days=f"hll_sketch_agg(xxhash64(ticker_symbol, full_date), {_SKETCH_BITS})",
            )
        )
    )
    estimate_exprs = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in ("tickers", "ticker_days")
    }
    return (
        monthly_sketches.withColumns(
            to_column_map(
                span="explode(array(left(string(month), 7), left(string(month), 4), 'all'))"
            )
        )
        .groupBy("span")
        .agg(*to_agg_columns(facts="sum(facts)", **estimate_exprs))
    )
