"""The raw feed and the derived views used by downstream analyses."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from barloom.functions import to_agg_columns, to_column_map
from barloom.functions.text import normalize_ticker
from barloom.operators.bar_metrics import with_daily_return
from barloom.operators.candles import daily_candles
from barloom.operators.cleaning import clean
from barloom.scaling.hot_keys import HotKeys, count_rows_per_key, select_hot_keys
from barloom.scaling.series import Series, apply_per_series

# Key columns of a bar and the sort order within a ticker. A redelivered bar sorts after the original.
BAR_KEY_COLUMNS = ["record_id", "ticker", "bar_time"]
BAR_ORDER = ["bar_time", "record_id"]


class Feed:
    """A single batch of raw bar records."""

    def __init__(self, records: DataFrame) -> None:
        self.records = records

    @cached_property
    def bars(self) -> DataFrame:
        """All valid records, including duplicates, normalized and with ``daily_return`` added."""
        return with_daily_return(clean(self.records))

    @cached_property
    def hot_tickers(self) -> HotKeys:
        """Tickers with too many rows for one task. Counts include invalid records, so only one column is read."""
        ticker_counts = count_rows_per_key(self.records, ["ticker"]).withColumns(
            to_column_map(ticker=normalize_ticker("ticker"))
        )
        return select_hot_keys(
            ticker_counts.groupBy("ticker").agg(*to_agg_columns(_rows="sum(_rows)"))
        )

    def candles(self) -> DataFrame:
        """Return one candle per ticker and day from deduplicated bars, partitioned by ticker."""
        return daily_candles(self.bars, self.hot_tickers)

    def count_up_to(self, limit: int) -> int:
        """Count valid bars up to ``limit``, stopping the scan once it is reached."""
        return len(self.bars.selectExpr("true").take(limit))

    def per_ticker(
        self, columns: Sequence[str], transform: Callable[[Series], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to each ticker's ordered bars, projected to ``BAR_KEY_COLUMNS`` and ``columns``."""
        bars = self.bars.selectExpr(*BAR_KEY_COLUMNS, *columns)
        return apply_per_series(
            bars, ["ticker"], BAR_ORDER, transform, self.hot_tickers
        )
