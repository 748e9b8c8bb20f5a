"""Approximate counts and quantiles from mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.loads.ticks import HOURLY_ACTIVITY, ingest_prices, summarise_activity
from tickloom.operators import sketches
from tickloom.operators.pairing import build_trades
from tickloom.operators.validation import accepted
from tickloom.sources.dataset import read_feeds, read_table
from tickloom.sources.warehouse import Warehouse


def approx_active_symbols(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct symbols and ticks per hour, day and month from stored hourly sketches."""
    warehouse = Warehouse(spark, output)
    prices = read_table(spark, data_dir, "price_ticks")
    table = warehouse.open(HOURLY_ACTIVITY)
    summarise_activity(table, ingest_prices(warehouse, prices))
    return sketches.estimate_distinct_counts(table.read())


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of each symbol's price-to-volume ratio."""
    return sketches.estimate_ratio_quantiles(build_trades(*read_feeds(spark, data_dir)))


def approx_heavy_symbols(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Estimate counts for symbols with at least ``share`` (default 1%) of a day's price records."""
    return sketches.find_heavy_hitters(
        accepted(read_table(spark, data_dir, "price_ticks")), share
    )
