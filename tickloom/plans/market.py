"""OHLCV bars, weighted average prices and cross-symbol analytics.

These jobs use only finite, positive prices. A *trade* pairs the first price and the first volume
for a symbol and event time, where both are finite and positive.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import PRICES
from tickloom.functions.numbers import is_positive
from tickloom.operators import bars, correlation, market
from tickloom.operators.keys import deduplicate_by_key
from tickloom.operators.pairing import build_trades
from tickloom.operators.prices import daily_volatility
from tickloom.operators.validation import accepted, filter_positive
from tickloom.sources.dataset import read_feeds, read_measure, read_table


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into hourly, daily and monthly OHLCV bars with VWAP."""
    return bars.build_ohlcv_bars(build_trades(*read_feeds(spark, data_dir)))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative intraday volume and volume-weighted average price at each trade."""
    prices, volumes = read_feeds(spark, data_dir)
    return bars.cumulative_vwap(build_trades(prices, volumes), like=accepted(prices))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, turnover and mean ratio by symbol and day, with sub- and grand totals."""
    return bars.build_turnover_cube(build_trades(*read_feeds(spark, data_dir)))


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily time-weighted average price (TWAP)."""
    return bars.time_weighted_prices(_read_positive_prices(spark, data_dir))


def gap_filled_prices(
    spark: SparkSession, data_dir: str, minutes: int = 15
) -> DataFrame:
    """Resample prices per symbol and day to ``minutes`` intervals, forward-filling gaps."""
    return bars.resample(_read_positive_prices(spark, data_dir), minutes * 60)


def daily_top_movers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` gainers and losers for each day."""
    return market.top_movers(_read_positive_prices(spark, data_dir), count)


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly market breadth and an equal-weighted index of listed symbols (base 100)."""
    listings = read_table(spark, data_dir, "listings")
    return market.equal_weight_index(_read_positive_prices(spark, data_dir), listings)


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily volatility from tick-to-tick returns after deduplication."""
    ticks = accepted(read_measure(spark, data_dir, PRICES))
    return daily_volatility(
        deduplicate_by_key(ticks).where(is_positive("price")), like=ticks
    )


def correlated_peers(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each symbol's top ``count`` peers by correlation of hourly returns."""
    return correlation.find_top_correlated_peers(
        market.hourly_returns(_read_positive_prices(spark, data_dir)), count
    )


def comoving_symbol_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Group symbols into connected components of the hourly return correlation graph."""
    return correlation.find_correlated_groups(
        market.hourly_returns(_read_positive_prices(spark, data_dir)), threshold
    )


def _read_positive_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_positive(read_measure(spark, data_dir, PRICES), "price")
