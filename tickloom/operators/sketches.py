"""Approximate aggregations using sketches that merge across tasks and time periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from tickloom.feeds import TICK_KEY
from tickloom.functions.clock import Grain, date_of, enclosing_periods
from tickloom.operators.pairing import RATIO

# A theta sketch of 2^14 hashes is exact up to that cardinality, with about 0.8% error above it.
# Unlike HyperLogLog, its estimate depends only on the distinct values, not duplicates or order.
_SKETCH_BITS = 14


def build_hourly_sketches(ticks: DataFrame) -> DataFrame:
    """Compute hourly row counts and theta sketches of distinct symbols and ticks."""
    return ticks.groupBy(Grain.HOUR.floor("event_time").alias("hour_start")).agg(
        count("*").alias("row_count"),
        # Hash first so that the empty symbol is counted; the sketch would otherwise skip it.
        theta_sketch_agg(xxhash64("symbol"), _SKETCH_BITS).alias("symbols"),
        theta_sketch_agg(xxhash64(*TICK_KEY), _SKETCH_BITS).alias("ticks"),
    )


def estimate_distinct_counts(hourly_sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate distinct symbols and ticks by hour, day and month."""

    def estimate_distinct(sketch_col: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch_col, _SKETCH_BITS))

    periods_df = hourly_sketches.select("*", enclosing_periods("hour_start"))
    return periods_df.groupBy("grain", "period_start").agg(
        F.sum("row_count").alias("row_count"),
        estimate_distinct("symbols").alias("approx_symbols"),
        estimate_distinct("ticks").alias("approx_ticks"),
    )


def estimate_ratio_quantiles(
    trades: DataFrame,
    percentiles: Sequence[int] = (5, 50, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate ratio percentiles per symbol, with a relative rank error within ``1 / accuracy``."""
    estimates = percentile_approx(RATIO, [pct / 100 for pct in percentiles], accuracy)
    quantiles_df = trades.groupBy("symbol").agg(
        count("*").alias("pair_count"), estimates.alias("at")
    )
    quantile_cols = [
        col("at")[i].alias(f"ratio_p{pct:02d}") for i, pct in enumerate(percentiles)
    ]
    return quantiles_df.select("symbol", "pair_count", *quantile_cols)


def find_heavy_hitters(ticks: DataFrame, share: float = 0.01) -> DataFrame:
    """Find symbols with at least ``share`` of a day's ticks, excluding any below half that share.

    Uses one frequent-items sketch per day, so it takes a single pass and its memory use is
    independent of symbol cardinality. The sketch is sized for an error below ``0.1 * share``, and
    symbols are kept if their estimated share is at least ``0.75 * share``.
    """
    cutoff = 0.75 * share
    top_k = int(2 / share)
    max_items_tracked = int(40 / share)
    daily_df = ticks.groupBy(date_of().alias("trade_date")).agg(
        count("*").alias("day_rows"),
        expr(f"approx_top_k(symbol, {top_k}, {max_items_tracked})").alias("top"),
    )
    candidates_df = daily_df.select(
        "trade_date", inline("top").alias("symbol", "approx_rows"), "day_rows"
    )
    return candidates_df.where(col("approx_rows") >= cutoff * col("day_rows"))
