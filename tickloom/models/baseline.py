"""Estimate each symbol's baseline trade size by sigma clipping."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    pandas_udf,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from tickloom.operators.skew import HOT_SLICES, find_hot_keys
from tickloom.session import materialize

# Margin added to the clipping threshold so floating-point error does not drop any volumes.
_TOLERANCE = 1e-6

_RESULT_SCHEMA = (
    "kept_count BIGINT, dropped_count BIGINT, clip_rounds INT, baseline_mean DOUBLE,"
    " baseline_stddev DOUBLE"
)


def compute_clipped_baseline(
    volumes: DataFrame, num_sigmas: float = 3.0, task_values: int = 1_000_000
) -> DataFrame:
    """Return each symbol's volume mean and standard deviation after sigma clipping converges.

    Trade sizes repeat, so each symbol is aggregated into a histogram and clipped to convergence in
    one UDF call. Symbols with more than roughly ``task_values`` distinct sizes fall back to
    distributed clipping, with one aggregation per iteration.
    """
    histogram = materialize(
        volumes.groupBy("symbol", "volume").agg(count("*").alias("trades"))
    )
    hot_keys = find_hot_keys(
        histogram, ["symbol"], slice_rows=task_values // HOT_SLICES
    )

    @pandas_udf(_RESULT_SCHEMA)
    def clip(sizes: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip_histogram(*hist, num_sigmas) for hist in zip(sizes, counts)]
        )

    bins = sort_array(collect_list(struct("volume", "trades"))).alias("bins")
    symbol_bins = histogram.where(~hot_keys.is_hot).groupBy("symbol").agg(bins)
    clipped = symbol_bins.select(
        "symbol", inline(array(clip("bins.volume", "bins.trades")))
    )
    if not hot_keys:
        return clipped
    return clipped.unionByName(
        _sigma_clip_distributed(volumes.where(hot_keys.is_hot), num_sigmas)
    )


def _sigma_clip_histogram(
    sizes: np.ndarray, counts: np.ndarray, num_sigmas: float
) -> tuple:
    total, iterations = counts.sum(), 0
    while True:
        mean = sizes[0] + np.average(sizes - sizes[0], weights=counts)
        stddev = np.sqrt(np.average((sizes - mean) ** 2, weights=counts))
        is_outlier = np.abs(sizes - mean) - num_sigmas * stddev > _TOLERANCE
        if not is_outlier.any():
            return counts.sum(), total - counts.sum(), iterations, mean, stddev
        sizes = sizes[~is_outlier]
        counts = counts[~is_outlier]
        iterations = iterations + 1


def _sigma_clip_distributed(volumes: DataFrame, num_sigmas: float) -> DataFrame:
    """Sigma-clip the few high-cardinality symbols by iteratively tightening their volume bounds."""
    sizes = materialize(volumes.select("symbol", "volume"))
    bounds = sizes.groupBy("symbol").agg(
        count("*").alias("total"),
        lit(0).alias("clip_rounds"),
        F.min("volume").alias("low"),
        F.max("volume").alias("high"),
    )
    mean = avg("volume")
    min_size = F.min("volume")
    max_size = F.max("volume")
    cutoff = num_sigmas * stddev_pop("volume") + _TOLERANCE
    has_outliers = (min_size < max_size) & (
        (min_size < mean - cutoff) | (max_size > mean + cutoff)
    )
    while True:
        # Safe to broadcast: there is one row per hot key, and the number of hot keys is capped.
        joined = sizes.join(broadcast(bounds), "symbol")
        inliers = joined.where(col("volume").between(col("low"), col("high")))
        stats = inliers.groupBy("symbol", "total").agg(
            count("*").alias("kept_count"),
            (col("total") - count("*")).alias("dropped_count"),
            (F.max("clip_rounds") + has_outliers.cast("int")).alias("clip_rounds"),
            mean.alias("baseline_mean"),
            when(min_size < max_size, stddev_pop("volume"))
            .otherwise(0.0)
            .alias("baseline_stddev"),
            when(has_outliers, greatest(min_size, mean - cutoff))
            .otherwise(min_size)
            .alias("low"),
            when(has_outliers, least(max_size, mean + cutoff))
            .otherwise(max_size)
            .alias("high"),
            has_outliers.alias("drops"),
        )
        bounds = materialize(stats)
        if bounds.where("drops").isEmpty():
            return bounds.drop("total", "low", "high", "drops")
