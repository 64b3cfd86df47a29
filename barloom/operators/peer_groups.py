"""Compare bars with their sector and industry peers.

Labels are matched exactly. Null and the empty string are valid groups; only the unknown label is excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions import to_agg_columns, to_select_exprs, to_column_map
from barloom.functions.numbers import round_result
from barloom.functions.text import UNKNOWN_LABEL
from barloom.scaling.joins import fits_broadcast, lookup_join
from barloom.scaling.scratch import checkpoint

PEER_COLUMNS = [
    "sector_avg_return",
    "sector_relative_performance",
    "industry_avg_return",
    "industry_relative_performance",
    "pe_vs_sector_avg",
]

_MEANS = {"mean_return": "avg(daily_return)", "mean_pe": "avg(nullif(trailing_pe, 0D))"}


class PeerMeans:
    """Mean return and P/E ratio for each sector and industry in a batch.

    A batch can be heavily skewed towards one sector, so the means use an aggregation and join instead of a window.
    """

    def __init__(self, bars: DataFrame) -> None:
        self._means = checkpoint(
            _explode_peer_groups(bars)
            .groupBy("group_kind", "label")
            .agg(*to_agg_columns(**_MEANS))
        )
        self._small = fits_broadcast(self._means)

    def compare(self, bars: DataFrame) -> DataFrame:
        """Add the ``PEER_COLUMNS``."""
        for group_kind in ("sector", "industry"):
            # Wrap the label in a struct to make the join key null-safe.
            group_means = self._means.filter(f"group_kind = '{group_kind}'").selectExpr(
                "struct(label) AS _group",
                *(f"{name} AS _{group_kind}_{name}" for name in _MEANS),
            )
            with_join_key = bars.withColumns(
                to_column_map(_group=f"struct({group_kind} AS label)")
            )
            bars = lookup_join(
                with_join_key, group_means, ["_group"], small=self._small
            ).drop("_group")
        return _with_peer_columns(bars)


def with_peer_comparison_within(bars: DataFrame, batch_col: str) -> DataFrame:
    """Add the ``PEER_COLUMNS``, computed per ``batch_col``. Only suitable for batches of bounded size."""
    mean_exprs = {
        f"_{group_kind}_{name}": f"IF({_is_peer_group(group_kind)}, {agg_expr} OVER (PARTITION BY {batch_col}, {group_kind}), NULL)"
        for group_kind in ("sector", "industry")
        for name, agg_expr in _MEANS.items()
    }
    return _with_peer_columns(bars.withColumns(to_column_map(**mean_exprs)))


def with_batch_means(bars: DataFrame, batch_col: str) -> DataFrame:
    """Add the ``PEER_COLUMNS`` and ``_batch_bars``, computed per ``batch_col``, for batches of any size.

    Windows run over sums pre-aggregated by batch, sector and industry, never over the bars. Pass materialized bars.
    """
    join_key = f"struct({batch_col}, sector, industry) AS _labels"
    pe_expr = "nullif(trailing_pe, 0D)"
    partial_aggs = to_agg_columns(
        bars="count(*)",
        returns="sum(daily_return)",
        pe_sum=f"sum({pe_expr})",
        pe_count=f"count({pe_expr})",
    )
    window_exprs = {"_batch_bars": f"sum(bars) OVER (PARTITION BY {batch_col})"}
    for group_kind in ("sector", "industry"):
        peer_window = f"OVER (PARTITION BY {batch_col}, {group_kind})"
        for name, sum_col, count_col in (
            ("mean_return", "returns", "bars"),
            ("mean_pe", "pe_sum", "pe_count"),
        ):
            mean_expr = f"try_divide(sum({sum_col}) {peer_window}, sum({count_col}) {peer_window})"
            window_exprs[f"_{group_kind}_{name}"] = (
                f"IF({_is_peer_group(group_kind)}, {mean_expr}, NULL)"
            )
    group_means = checkpoint(
        bars.groupBy(batch_col, "sector", "industry")
        .agg(*partial_aggs)
        .selectExpr(join_key, *to_select_exprs(**window_exprs))
    )
    return _with_peer_columns(
        lookup_join(bars.selectExpr("*", join_key), group_means, ["_labels"]).drop(
            "_labels"
        )
    )


def compute_group_averages(bars: DataFrame) -> DataFrame:
    """Compute bar and ticker counts, mean return and mean P/E ratio for each sector and industry."""
    return (
        _explode_peer_groups(bars)
        .groupBy("group_kind", "label")
        .agg(
            *to_agg_columns(
                bars="count(*)",
                tickers="count(DISTINCT ticker)",
                avg_return=round_result(_MEANS["mean_return"]),
                avg_trailing_pe=round_result(_MEANS["mean_pe"]),
            )
        )
    )


def _is_peer_group(label_col: str) -> str:
    return f"{label_col} IS DISTINCT FROM '{UNKNOWN_LABEL}'"


def _explode_peer_groups(bars: DataFrame) -> DataFrame:
    unpivot_expr = (
        "stack(2, 'sector', sector, 'industry', industry) AS (group_kind, label)"
    )
    return bars.selectExpr(
        "ticker", "daily_return", "trailing_pe", unpivot_expr
    ).filter(_is_peer_group("label"))


def _with_peer_columns(bars: DataFrame) -> DataFrame:
    return bars.withColumns(
        to_column_map(
            sector_avg_return=round_result("_sector_mean_return"),
            sector_relative_performance=round_result(
                "daily_return - _sector_mean_return"
            ),
            industry_avg_return=round_result("_industry_mean_return"),
            industry_relative_performance=round_result(
                "daily_return - _industry_mean_return"
            ),
            pe_vs_sector_avg=(
                "IF(trailing_pe <> 0 AND _sector_mean_pe > 0, "
                f"{round_result('try_divide(trailing_pe, _sector_mean_pe)')}, NULL)"
            ),
        )
    )
