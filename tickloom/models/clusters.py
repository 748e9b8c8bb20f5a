"""Cluster symbols by trade count, mean price and mean volume."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    explode,
    lit,
    log,
    stddev_pop,
    struct,
)

from tickloom.session import materialize

PROFILE_FEATURES = ("pair_count", "mean_price", "mean_volume")

_MAX_STARTS = 20


def build_symbol_profiles(trades: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Aggregate the clustering features for each symbol with at least ``min_pairs`` trades."""
    profiles = trades.groupBy("symbol").agg(
        count("*").alias("pair_count"),
        avg("price").alias("mean_price"),
        avg("volume").alias("mean_volume"),
    )
    return profiles.where(F.col("pair_count") >= min_pairs)


def cluster_symbols(
    profiles: DataFrame, k: int = 4, max_cost_ratio: float = 0.55
) -> DataFrame:
    """Add a ``cluster_id`` by running k-means on the standardised log features.

    K-means can converge to a poor local optimum. If the training cost exceeds ``max_cost_ratio``
    of the total sum of squares, up to two more models are fitted and the best is used. Runs that
    produce an empty cluster are discarded.
    """
    profiles = materialize(profiles)
    points = profiles.withColumn("point", _standardise_features(profiles))
    distinct_points = [
        row.point for row in points.select("point").distinct().take(k + 1)
    ]
    if len(distinct_points) <= k:
        centroids = array(*map(lit, sorted(distinct_points))).cast(
            "array<array<double>>"
        )
        cluster_id = array_position(centroids, F.col("point")).cast("int") - 1
        return points.withColumn("cluster_id", cluster_id).drop("point")

    features = points.withColumn("features", array_to_vector("point"))
    sum_squares = (
        features.select(explode("point").alias("x"))
        .agg(F.sum(F.col("x") ** 2))
        .first()[0]
    )
    models = []
    for seed in range(_MAX_STARTS):
        model = KMeans(k=k, seed=seed, maxIter=100, tol=5e-3).fit(features)
        cluster_sizes = model.summary.clusterSizes
        if len(cluster_sizes) == k and min(cluster_sizes) > 0:
            models.append(model)
            if (
                model.summary.trainingCost <= max_cost_ratio * sum_squares
                or len(models) == 3
            ):
                break
    if not models:
        raise RuntimeError(f"None of {_MAX_STARTS} starts filled all {k} clusters")
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return (
        best_model.setPredictionCol("cluster_id")
        .transform(features)
        .drop("point", "features")
    )


def _standardise_features(profiles: DataFrame) -> Column:
    """Scale the log features to zero mean and unit variance. Constant features become 0."""
    log_cols = [log(name) for name in PROFILE_FEATURES]
    moments = profiles.agg(
        *[struct(avg(col), stddev_pop(col)) for col in log_cols]
    ).first()
    return array(
        *[
            (col - mean) / stddev if stddev and stddev > 1e-12 else lit(0.0)
            for col, (mean, stddev) in zip(log_cols, moments)
        ]
    )
