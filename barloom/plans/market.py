"""Jobs on daily candles: resampling, market-wide analytics and watchlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import (
    backtest,
    candles,
    dividends,
    market,
    risk,
    signals,
    splits,
    watchlists,
)
from barloom.plans.readers import read_feed, read_requested_history
from barloom.sources.inputs import read_table
from barloom.sources.outputs import Output
from barloom.sources.schemas import PRICES


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bars into one OHLCV candle per ticker and day.

    Bars are deduplicated, keeping the latest version. Most market analytics and all forecasts use these candles.
    """
    return (
        read_feed(spark, data_dir)
        .candles()
        .selectExpr(
            "ticker",
            "trade_day",
            *PRICES,
            "volume",
            "bars",
            "daily_return",
            "sector",
            "market_cap",
        )
    )


def weekly_monthly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily candles to weekly (``1W``) and monthly (``1M``) candles for long-range charts.

    Partial weeks and months are included; ``days`` is the number of daily candles aggregated.
    """
    return candles.resample(read_feed(spark, data_dir).candles())


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume and price by trading session, to compare extended hours with regular hours.

    One row per ticker, day and session. Bars without a time of day are excluded.
    """
    return candles.session_activity(read_feed(spark, data_dir).bars)


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ticker's drawdowns from its peak close, with their depth, duration and recovery date.

    One row per episode; ``recovery_day`` is null for an ongoing drawdown.
    """
    return signals.drawdown_episodes(read_feed(spark, data_dir).candles())


def var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest historical value at risk (VaR) against its expected 5% breach rate.

    One row per ticker. Each day is tested against the preceding 61 days.
    """
    return risk.backtest_value_at_risk(read_feed(spark, data_dir).candles())


def crossover_backtest(
    spark: SparkSession, data_dir: str, short_days: int = 7, long_days: int = 30
) -> DataFrame:
    """Backtest a moving average crossover strategy against buy-and-hold.

    One row per ticker with more days than the long window, with its trades, both returns and maximum drawdown.
    """
    return backtest.backtest_crossovers(
        read_feed(spark, data_dir).candles(), short_days, long_days
    )


def split_adjusted_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Back-adjust prices and volumes for stock splits, which would otherwise distort averages and drawdowns.

    Overwrites ``adjusted_bars``. Every run starts from the unadjusted bars, so the job is idempotent.
    """
    traded_bars = read_table(spark, data_dir, "traded_bars")
    actions = read_table(spark, data_dir, "corporate_actions")
    output = Output(spark, output_dir, "split_adjusted_bars")
    return output.publish(
        "adjusted_bars", splits.adjust_for_splits(traded_bars, actions)
    )


def top_movers(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` gainers and top ``limit`` losers for each trading day."""
    return market.top_movers(read_feed(spark, data_dir).candles(), limit)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth indicators.

    One row per day: advancers, decliners, 365-day highs and lows, and the cumulative advance-decline line.
    """
    return market.compute_market_breadth(read_feed(spark, data_dir).candles())


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each sector's daily returns into an index with a base value of 100.

    Returns are weighted by market cap, so the index behaves like a sector fund.
    """
    return market.sector_index(read_feed(spark, data_dir).candles())


def sector_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's ``alpha`` and ``beta`` relative to its sector.

    One row per ticker and sector with at least 30 days. Each ticker is excluded from its own sector benchmark.
    """
    return market.sector_beta(read_feed(spark, data_dir).candles())


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate return quantiles per sector and month, from the 5th to the 95th percentile, for box plots.

    Quantile sketches keep the cost stable even when the feed is heavily skewed towards one sector.
    """
    return market.compute_return_quantiles(read_feed(spark, data_dir).bars)


def stock_screener(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the tickers with the highest Sharpe ratios in each sector and market cap category.

    Each row includes the price and indicators of the ticker's latest bar.
    """
    return market.screen_tickers(read_feed(spark, data_dir), limit)


def trailing_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the vendor's dividend rate with each symbol's trailing twelve-month dividends."""
    history = read_table(spark, data_dir, "vendor_history")
    profiles = read_table(spark, data_dir, "vendor_profiles")
    return dividends.compute_trailing_dividends(history, profiles)


def total_return_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of one share over time with dividends reinvested, making payers and non-payers comparable."""
    return dividends.reinvest_dividends(read_table(spark, data_dir, "vendor_history"))


def watchlist_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return and risk of each watchlist as an equal-weighted portfolio over its requested period.

    One row per request with a valid quote.
    """
    requests = read_table(spark, data_dir, "load_requests")
    return watchlists.compute_portfolio_risk(
        requests, read_requested_history(spark, data_dir, requests)
    )


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations for tickers on the same watchlist.

    One row per pair that shares a request and at least 20 trading days.
    """
    requests = read_table(spark, data_dir, "load_requests")
    return watchlists.compute_pair_correlations(
        requests, read_feed(spark, data_dir).candles()
    )


def correlation_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.6
) -> DataFrame:
    """Group watchlist tickers into connected components, using strongly correlated pairs as edges.

    One row per ticker in ``watchlist_correlations``. Each group is labelled with its first ticker.
    """
    return watchlists.find_correlated_groups(
        watchlist_correlations(spark, data_dir), threshold
    )
