"""Jobs that compute and serve dashboard data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from barloom.errors import MissingTableError, NoDataError
from barloom.operators import panels
from barloom.operators.periods import DEFAULT_PERIOD, validate_period
from barloom.plans.readers import read_feed
from barloom.sources.inputs import read_table
from barloom.sources.outputs import Output
from barloom.sources.schemas import to_ddl
from barloom.sources.tables import Table


def get_chart_table(output: Output) -> Table:
    """Return the table that the dashboard queries by symbol and period. A symbol's rows are replaced together."""
    columns = {
        "panel": "string",
        **panels.CHART_COLUMNS,
        **panels.STATISTIC_COLUMNS,
        **panels.BIN_COLUMNS,
    }
    return Table(
        output.spark,
        output.path("charts"),
        to_ddl(columns),
        key=("symbol",),
        sort_by=("symbol", "period_code"),
    )


def refresh_symbols(history: DataFrame, output: Output) -> None:
    """Replace all panels of the given symbols from their full ``history``. Other symbols are unchanged."""
    charts = get_chart_table(output)
    charts.append(panels.build_dashboard_panels(history))
    charts.compact()


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Precompute all chart series, so that serving a chart is a lookup.

    Overwrites the ``charts`` table with one row per period and valid quote. Indicators reset for each period.
    """
    series = panels.build_chart_series(
        read_table(spark, data_dir, "vendor_history")
    ).withColumn("panel", lit("series"))
    return (
        get_chart_table(Output(spark, output_dir, "dashboard_refresh"))
        .replace(series)
        .select(*panels.CHART_COLUMNS)
    )


def dashboard_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Precompute all dashboard panels: chart series, key statistics and the return histogram.

    Overwrites the ``charts`` table in one atomic commit, so readers always see consistent panels. Returns every
    stored histogram bin joined with the statistics for its symbol and period.
    """
    charts = get_chart_table(Output(spark, output_dir, "dashboard_publish"))
    published = charts.replace(
        panels.build_dashboard_panels(read_table(spark, data_dir, "vendor_history"))
    )
    join_keys = ["symbol", "period_code"]
    statistics = published.filter("panel = 'statistics'").select(
        *join_keys, *panels.STATISTIC_COLUMNS
    )
    return (
        published.filter("panel = 'histogram'")
        .select(*join_keys, *panels.BIN_COLUMNS)
        .join(statistics, join_keys)
    )


def ticker_panels(
    spark: SparkSession, data_dir: str, ticker: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Read one ticker's statistics, series and histogram for one period from a published dashboard directory.

    The ``panel`` column identifies the row type. Raises ``NoDataError`` if no rows match.
    """
    panel_rows = _read_panels(spark, data_dir, ticker, period)
    if panel_rows.isEmpty():
        raise NoDataError(f"no data for {ticker!r} over {period}")
    return panel_rows.orderBy(desc("panel"), "trade_date", "quote_id", "bin_no")


def ticker_charts(
    spark: SparkSession, data_dir: str, ticker: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Read one ticker's chart series for one period from the output directory of a refresh or a load cycle."""
    series = _read_panels(spark, data_dir, ticker, period).filter("panel = 'series'")
    return series.select(*panels.CHART_COLUMNS).orderBy("trade_date", "quote_id")


def stats_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the key statistics: last close, return, range, mean volume and volatility.

    Returns one row per symbol and period that has a valid quote.
    """
    bars = panels.build_period_bars(read_table(spark, data_dir, "vendor_history"))
    return panels.compute_key_statistics(
        bars, ["symbol", "period_code"], "quote_id"
    ).drop("last_time")


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid bar's fitted value on its ticker's least-squares trend line, for the price chart overlay.

    Time is measured in calendar days, so trading gaps do not distort the line.
    """
    closes = read_feed(spark, data_dir).bars.select(
        "record_id", "ticker", "bar_time", "close_price"
    )
    return panels.with_trend(closes).drop("close_price")


def sector_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sector performance heatmap from each ticker's latest bar.

    Returns one row per sector, with tickers weighted equally. ``heat`` is clamped to the range of the color scale.
    """
    return panels.compute_sector_heatmap(read_feed(spark, data_dir).bars)


def returns_histogram(
    spark: SparkSession, data_dir: str, bin_width: float = panels.BIN_WIDTH
) -> DataFrame:
    """Compute a histogram of each ticker's returns; ``bin_width`` is in percentage points.

    Empty bins are omitted, so an extreme outlier adds only one row.
    """
    return panels.compute_return_histogram(read_feed(spark, data_dir).bars, bin_width)


def _read_panels(
    spark: SparkSession, data_dir: str, ticker: str, period: str
) -> DataFrame:
    validate_period(period)
    charts = get_chart_table(Output(spark, data_dir, "dashboard"))
    if not charts.exists():
        raise MissingTableError(
            f"{data_dir} holds no charts; run dashboard_publish with it as the output folder"
        )
    symbol_rows = charts.read(
        lambda df: df.filter(col("symbol") == ticker.strip().upper())
    )
    return symbol_rows.filter(col("period_code") == period)
