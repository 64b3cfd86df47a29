"""Market-wide analytics: top movers, breadth, sector indices and stock screens."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.config import DEFAULT_CONFIG
from barloom.functions import to_agg_columns, to_column_map
from barloom.functions.dates import utc_month
from barloom.functions.numbers import correlation, to_fixed_point, has_multiple_values
from barloom.functions.text import is_known_label
from barloom.operators.bar_metrics import MARKET_CAP_CATEGORY
from barloom.operators.candles import DAILY_WINDOW_SPEC
from barloom.operators.feed import Feed
from barloom.operators.indicators import INDICATOR_INPUTS, with_indicators
from barloom.operators.peer_groups import PeerMeans
from barloom.operators.risk import with_risk_metrics
from barloom.scaling.concurrency import run_concurrently
from barloom.scaling.joins import lookup_join
from barloom.scaling.numbering import top_per_key
from barloom.scaling.scratch import checkpoint
from barloom.scaling.series import IS_LAST, Series

INDEX_BASE = 100
MIN_BETA_DAYS = 30
YEAR_DAYS = 365
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def top_movers(candles: DataFrame, limit: int) -> DataFrame:
    """Return the top gainers and losers for each day."""
    movers = candles.filter("daily_return <> 0").withColumns(
        to_column_map(side="IF(daily_return > 0, 'gainer', 'loser')")
    )
    ranked = top_per_key(
        movers, ["trade_day", "side"], "abs(daily_return) DESC, ticker", limit, "place"
    )
    return ranked.selectExpr(
        "trade_day", "side", "place", "ticker", "daily_return", "close_price", "volume"
    )


def compute_market_breadth(candles: DataFrame) -> DataFrame:
    """Count advancers, decliners and new 365-day highs and lows per day, and add the advance-decline line."""
    price_changes = candles.withColumns(
        to_column_map(move=f"close_price - lag(close_price) OVER ({DAILY_WINDOW_SPEC})")
    )
    daily_counts = (
        _with_yearly_extremes(price_changes)
        .groupBy("trade_day")
        .agg(
            *to_agg_columns(
                tickers="count(*)",
                advancers="count_if(move > 0)",
                decliners="count_if(move < 0)",
                unchanged="count_if(move = 0)",
                new_highs="count_if(high_price > year_high)",
                new_lows="count_if(low_price < year_low)",
            )
        )
    )
    # The unpartitioned window is safe: only one row per day remains, regardless of the number of tickers.
    return daily_counts.withColumns(
        to_column_map(
            advance_decline_line="sum(advancers - decliners) OVER (ORDER BY trade_day)"
        )
    )


def sector_index(candles: DataFrame) -> DataFrame:
    """Compute each sector's market-cap-weighted daily return and compounded index level."""
    returns = (
        candles.filter(f"market_cap > 0 AND {is_known_label('sector')}")
        .groupBy("sector", "trade_day")
        .agg(
            *to_agg_columns(
                members="count(*)",
                sector_return="sum(daily_return * market_cap) / sum(double(market_cap))",
            )
        )
    )
    series = Series.bounded(returns, ["sector"], ["trade_day"])
    compounded = series.compounded("growth", "1 + sector_return / 100")
    return compounded.rows.selectExpr(
        *returns.columns, f"{INDEX_BASE} * growth AS index_level"
    )


def sector_beta(candles: DataFrame) -> DataFrame:
    """Regress each ticker's returns on the leave-one-out mean return of its sector.

    The peer mean is derived by subtracting the ticker's return from the sector total, which avoids a self-join.
    Totals are fixed-point integers, so rounding error cannot add variance to a constant peer return.
    """
    members = checkpoint(
        candles.filter(is_known_label("sector")).select(
            "ticker", "sector", "trade_day", "daily_return"
        )
    )
    fixed_point_return = to_fixed_point("daily_return")
    totals = members.groupBy("sector", "trade_day").agg(
        *to_agg_columns(total=f"sum({fixed_point_return})", peers="count(*) - 1")
    )
    slope = "try_divide(covar_pop(peer_return, daily_return), var_pop(peer_return))"
    beta = f"CASE WHEN NOT {has_multiple_values('peer_return')} THEN NULL WHEN {has_multiple_values('daily_return')} THEN {slope} ELSE 0D END"
    return (
        lookup_join(
            members,
            checkpoint(totals.filter("peers > 0")),
            ["sector", "trade_day"],
            "inner",
        )
        .withColumns(
            to_column_map(peer_return=f"(total - {fixed_point_return}) / peers / 1e4")
        )
        .groupBy("ticker", "sector")
        .agg(
            *to_agg_columns(
                days="count(*)",
                beta=beta,
                alpha=f"avg(daily_return) - {beta} * avg(peer_return)",
                correlation=correlation("peer_return", "daily_return"),
            )
        )
        .filter(f"days >= {MIN_BETA_DAYS}")
    )


def compute_return_quantiles(bars: DataFrame) -> DataFrame:
    """Compute approximate return quantiles per sector and month, using mergeable sketches with a 0.1% rank error."""
    probabilities = ", ".join(str(probability) for probability in QUANTILES.values())
    return (
        bars.filter(is_known_label("sector"))
        .withColumns(to_column_map(month_start=utc_month("bar_time")))
        .groupBy("sector", "month_start")
        .agg(
            *to_agg_columns(
                bars="count(*)",
                spread=f"percentile_approx(daily_return, array({probabilities}), 1000)",
            )
        )
        .selectExpr(
            "sector",
            "month_start",
            "bars",
            *(f"spread[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )


def screen_tickers(feed: Feed, limit: int) -> DataFrame:
    """Return the top tickers by Sharpe ratio per sector and market cap category, as of each ticker's latest bar."""
    company_columns = [
        "sector",
        "industry",
        "trailing_pe",
        f"{MARKET_CAP_CATEGORY} AS market_cap_category",
    ]
    batch_size = feed.count_up_to(DEFAULT_CONFIG.short_period + 1)

    def compute_latest_metrics(series: Series) -> DataFrame:
        recent_bars = with_risk_metrics(series).tail(DEFAULT_CONFIG.lookback + 1)
        return with_indicators(recent_bars, batch_size).rows.filter(IS_LAST)

    latest_bars, peer_means = run_concurrently(
        feed.records.sparkSession,
        lambda: feed.per_ticker(
            [*INDICATOR_INPUTS, *company_columns], compute_latest_metrics
        ),
        lambda: PeerMeans(feed.bars),
    )
    eligible = latest_bars.filter(
        f"{is_known_label('sector')} AND market_cap_category IS NOT NULL AND sharpe_ratio IS NOT NULL"
    )
    ranked = top_per_key(
        eligible,
        ["sector", "market_cap_category"],
        "sharpe_ratio DESC, ticker",
        limit,
        "place",
    )
    return peer_means.compare(ranked).selectExpr(
        "sector",
        "market_cap_category",
        "place",
        "ticker",
        "bar_time",
        "close_price",
        "sharpe_ratio",
        "max_drawdown",
        "rsi_14",
        "price_vs_ma30",
        "pe_vs_sector_avg",
    )


def _with_yearly_extremes(candles: DataFrame) -> DataFrame:
    """Add ``year_high`` and ``year_low``, the ticker's high and low over the ``YEAR_DAYS`` before each candle.

    Spark would rescan a sliding window frame for every row. Instead, dates are split into buckets of that length
    (``lap``), so each lookback is a prefix of the current bucket plus a suffix of the previous one. Replicating
    every candle into the next bucket (``echo``) lets both parts be computed as a running min or max.
    """
    bucket_spec = "PARTITION BY ticker, lap ORDER BY lap_day"
    over_current_bucket = (
        f"OVER ({bucket_spec} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    over_previous_bucket = f"OVER ({bucket_spec} DESC)"

    def build_bucket_aggs(agg_func: str, column: str) -> str:
        return f"{agg_func}(IF(echo, NULL, {column})) {over_current_bucket}, {agg_func}(IF(echo, {column}, NULL)) {over_previous_bucket}"

    return (
        candles.selectExpr("*", "explode(array(false, true)) AS echo")
        .withColumns(
            to_column_map(lap=f"floor(unix_date(trade_day) / {YEAR_DAYS}) + int(echo)")
        )
        .withColumns(to_column_map(lap_day=f"pmod(unix_date(trade_day), {YEAR_DAYS})"))
        .withColumns(
            to_column_map(
                year_high=f"greatest({build_bucket_aggs('max', 'high_price')})",
                year_low=f"least({build_bucket_aggs('min', 'low_price')})",
            )
        )
        .filter("NOT echo")
    )
