"""Price, volume and valuation metrics computed from a single bar."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions import to_column_map
from barloom.functions.numbers import percent_change, round_half_up

BASIC_COLUMNS = [
    "daily_return",
    "price_range",
    "typical_price",
    "relative_volume",
    "volume_weighted_price",
    "pe_growth",
    "market_cap_category",
]

# Inclusive lower bounds of the mid-cap and large-cap categories.
MID_CAP_THRESHOLD = 2_000_000_000
LARGE_CAP_THRESHOLD = 10_000_000_000

DAILY_RETURN = (
    f"coalesce({round_half_up(percent_change('close_price', 'open_price'))}, 0D)"
)
TYPICAL_PRICE = round_half_up("(high_price + low_price + close_price) / 3")
MARKET_CAP_CATEGORY = (
    f"CASE WHEN market_cap >= {LARGE_CAP_THRESHOLD} THEN 'Large' WHEN market_cap >= {MID_CAP_THRESHOLD} THEN 'Mid' "
    "WHEN market_cap <> 0 THEN 'Small' END"
)
RETURN_SIGN = "IF(daily_return >= 0, 'positive', 'negative')"


def with_daily_return(bars: DataFrame) -> DataFrame:
    """Add the open-to-close return in percent, or 0 if the open is 0."""
    return bars.withColumns(to_column_map(daily_return=DAILY_RETURN))


def with_bar_metrics(bars: DataFrame) -> DataFrame:
    """Add all ``BASIC_COLUMNS`` except ``daily_return``. ``volume_weighted_price`` is the bar's traded value."""
    relative_volume = round_half_up("try_divide(volume, average_volume)")
    return bars.withColumns(
        to_column_map(
            price_range=round_half_up("high_price - low_price"),
            typical_price=TYPICAL_PRICE,
            relative_volume=f"IF(average_volume > 0, {relative_volume}, 1D)",
            pe_growth=round_half_up("nullif(trailing_pe, 0D) - nullif(forward_pe, 0D)"),
            market_cap_category=MARKET_CAP_CATEGORY,
        )
    ).withColumns(
        to_column_map(
            volume_weighted_price=round_half_up("nullif(typical_price, 0D) * volume")
        )
    )
