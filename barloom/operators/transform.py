"""The full transformation of clean bars: per-bar, rolling, peer-group and risk metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.config import DEFAULT_CONFIG, TRANSFORMATION_VERSION, TransformConfig
from barloom.functions import to_column_map
from barloom.functions.numbers import NULL_DOUBLE
from barloom.operators.bar_metrics import (
    BASIC_COLUMNS,
    with_bar_metrics,
    with_daily_return,
)
from barloom.operators.cleaning import BAR_COLUMNS
from barloom.operators.feed import BAR_KEY_COLUMNS, Feed
from barloom.operators.indicators import (
    INDICATOR_COLUMNS,
    apply_with_indicators,
    with_indicators,
)
from barloom.operators.peer_groups import (
    PEER_COLUMNS,
    PeerMeans,
    with_batch_means,
    with_peer_comparison_within,
)
from barloom.operators.risk import RISK_COLUMNS, with_risk_metrics
from barloom.scaling.concurrency import run_concurrently
from barloom.scaling.hot_keys import find_hot_keys
from barloom.scaling.series import Series, apply_per_series

METRIC_COLUMNS = [*BASIC_COLUMNS, *INDICATOR_COLUMNS, *PEER_COLUMNS, *RISK_COLUMNS]


def transform_feed(feed: Feed, config: TransformConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the ``METRIC_COLUMNS`` to the feed's clean bars.

    Indicators and risk metrics share one shuffle by ticker. The other metrics are added after it, which keeps the
    shuffled rows narrow.
    """
    value_columns = [name for name in feed.bars.columns if name not in BAR_KEY_COLUMNS]

    def compute_window_metrics() -> DataFrame:
        if config.technical_indicators:
            return apply_with_indicators(
                feed,
                lambda series: _with_risk_phase(series, config),
                value_columns,
                config,
            )
        return (
            feed.per_ticker(
                value_columns, lambda series: with_risk_metrics(series).rows
            )
            if config.risk_metrics
            else feed.bars
        )

    enriched, peer_means = run_concurrently(
        feed.records.sparkSession,
        compute_window_metrics,
        lambda: PeerMeans(feed.bars) if config.sector_analysis else None,
    )
    return _select_output_columns(
        peer_means.compare(enriched) if peer_means else enriched,
        ["record_id", *BAR_COLUMNS],
    )


def transform_documents(
    bars: DataFrame, document_column: str, config: TransformConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add the ``METRIC_COLUMNS`` to clean bars, treating each JSON document as an independent batch.

    Each document was ingested as a single value, so its bars fit in one task and all phases share one shuffle.
    """
    returns = with_daily_return(bars).repartition(document_column)
    series = Series.bounded(
        returns, [document_column, "ticker"], ["bar_time", "record_no"]
    )
    if config.technical_indicators:
        series_with_counts = series.derive(
            _batch_bars=f"count(*) OVER (PARTITION BY {document_column})"
        )
        series = with_indicators(series_with_counts, "_batch_bars", config)
    enriched = _with_risk_phase(series, config)
    if config.sector_analysis:
        enriched = with_peer_comparison_within(enriched, document_column)
    return _select_output_columns(enriched, bars.columns)


def transform_batches(
    bars: DataFrame,
    batch_column: str,
    tiebreak_columns: list[str],
    config: TransformConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Add the ``METRIC_COLUMNS`` to materialized clean bars, independently per batch. Batches can be of any size.

    ``tiebreak_columns`` orders bars with the same ticker and timestamp.
    """

    def compute_window_metrics(series: Series) -> DataFrame:
        if config.technical_indicators:
            series = with_indicators(series, "_batch_bars", config)
        return _select_output_columns(_with_risk_phase(series, config), bars.columns)

    bars_with_means, hot_keys = run_concurrently(
        bars.sparkSession,
        lambda: with_batch_means(with_daily_return(bars), batch_column),
        lambda: find_hot_keys(bars, [batch_column, "ticker"]),
    )
    rows = (
        bars_with_means
        if config.sector_analysis
        else bars_with_means.drop(*PEER_COLUMNS)
    )
    return apply_per_series(
        rows,
        [batch_column, "ticker"],
        ["bar_time", *tiebreak_columns],
        compute_window_metrics,
        hot_keys,
    )


def with_metadata(records: DataFrame) -> DataFrame:
    """Add the run timestamp and the version of the metric definitions to each record."""
    return records.withColumns(
        to_column_map(
            transformation_timestamp="current_timestamp()",
            transformation_version=f"'{TRANSFORMATION_VERSION}'",
        )
    )


def _with_risk_phase(series: Series, config: TransformConfig) -> DataFrame:
    return (with_risk_metrics(series) if config.risk_metrics else series).rows


def _select_output_columns(enriched: DataFrame, bar_columns: list[str]) -> DataFrame:
    """Add per-bar metrics, then select ``bar_columns`` and all metrics. Metrics from skipped phases are null."""
    bars_with_metrics = with_bar_metrics(enriched)
    available_columns = set(bars_with_metrics.columns)
    metric_exprs = [
        name if name in available_columns else f"{NULL_DOUBLE} AS {name}"
        for name in METRIC_COLUMNS
    ]
    return bars_with_metrics.selectExpr(*bar_columns, *metric_exprs)
