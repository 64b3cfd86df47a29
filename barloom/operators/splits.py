"""Split adjustment of raw bars, so that a stock split does not appear as a price drop."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions import to_agg_columns, to_select_exprs, to_column_map
from barloom.functions.dates import utc_day
from barloom.functions.numbers import finite, is_finite
from barloom.operators.cleaning import HAS_VALID_PRICES
from barloom.scaling.joins import lookup_join
from barloom.scaling.scratch import checkpoint
from barloom.sources.schemas import PRICES


def get_effective_splits(actions: DataFrame) -> DataFrame:
    """Return the latest valid split ratio per symbol and ex-date. A ratio of 1 cancels the split."""
    valid_actions = actions.filter(
        f"ex_date IS NOT NULL AND split_ratio > 0 AND {is_finite('split_ratio')}"
    )
    latest_actions = valid_actions.groupBy("symbol", "ex_date").agg(
        *to_agg_columns(ratio="max_by(split_ratio, action_id)")
    )
    return latest_actions.filter("ratio <> 1")


def adjust_for_splits(unadjusted_bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Deduplicate valid bars, divide their prices and dividend by ``split_factor`` and multiply their volume by it.

    The factor is the product of the split ratios after the bar's date, up to the date of its symbol's latest bar.
    Each symbol's splits are joined as one array (at most one entry per day), so the bars need no sort or window.
    """
    bars = unadjusted_bars.filter(HAS_VALID_PRICES)
    bar_day_expr = utc_day("bar_time")
    last_bar_days = bars.groupBy("symbol").agg(
        *to_agg_columns(last_day=utc_day("max(bar_time)"))
    )
    applicable_splits = (
        get_effective_splits(actions)
        .join(last_bar_days, "symbol")
        .filter("ex_date <= last_day")
    )
    sorted_splits_expr = "sort_array(collect_list(struct(ex_date, ratio)), false)"
    splits = checkpoint(
        applicable_splits.groupBy("symbol").agg(
            *to_agg_columns(splits=sorted_splits_expr)
        )
    )
    factor_expr = f"aggregate(splits, 1D, (factor, split) -> IF(split.ex_date > {bar_day_expr}, factor * split.ratio, factor))"
    bars_with_factor = lookup_join(bars, splits, ["symbol"]).withColumns(
        to_column_map(split_factor=f"coalesce({factor_expr}, 1D)")
    )
    adjusted_exprs = to_select_exprs(
        split_factor=finite("split_factor"),
        **{price: finite(f"try_divide({price}, split_factor)") for price in PRICES},
        volume=finite("volume * split_factor"),
        dividend=finite(
            f"try_divide({finite('dividend', otherwise='0D')}, split_factor)"
        ),
    )
    return (
        bars_with_factor.drop("splits")
        .distinct()
        .selectExpr("bar_id", "symbol", "bar_time", *adjusted_exprs)
    )
