"""Statistical and machine learning jobs over the price and volume feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from tickloom.feeds import PRICES, TICK_KEY, VOLUMES
from tickloom.functions.clock import HOUR_SECONDS, seconds
from tickloom.functions.numbers import is_positive
from tickloom.models import (
    anomalies,
    baseline,
    clusters,
    factor,
    forecast,
    next_move,
    regimes,
)
from tickloom.models.holdout import hold_out_last_day
from tickloom.models.regression import regress_volume_on_move
from tickloom.operators.keys import deduplicate_by_key
from tickloom.operators.market import hourly_returns
from tickloom.operators.pairing import deduplicate_and_pair, union_feeds, build_trades
from tickloom.operators.validation import accepted, filter_positive
from tickloom.session import materialize
from tickloom.sources.dataset import read_feeds, read_measure


def clipped_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's baseline trade size using iterative three-sigma clipping."""
    volumes = filter_positive(read_measure(spark, data_dir, VOLUMES), "volume")
    return baseline.compute_clipped_baseline(volumes)


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leading common factor of hourly returns and each symbol's loading on it."""
    prices = filter_positive(read_measure(spark, data_dir, PRICES), "price")
    return factor.compute_leading_factor(hourly_returns(prices))


def volume_move_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress traded volume on the relative price change from the open, per symbol."""
    return regress_volume_on_move(build_trades(*read_feeds(spark, data_dir)))


def next_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for whether the next price rises, and score the held-out last day."""
    ticks = accepted(read_measure(spark, data_dir, PRICES))
    prices = deduplicate_by_key(ticks).where(is_positive("price"))
    split = hold_out_last_day(
        materialize(next_move.build_labelled_examples(prices, like=ticks))
    )
    predictions = next_move.score(split.held_out, next_move.fit(split.training))
    return predictions.select("seq", *TICK_KEY, "went_up", "up_probability")


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly volume per symbol for the held-out last day and join the actual volume."""
    volumes = filter_positive(read_measure(spark, data_dir, VOLUMES), "volume")
    split = hold_out_last_day(materialize(forecast.aggregate_hourly_volume(volumes)))
    predictions = forecast.forecast_day(split.training)
    with_actuals = predictions.join(split.held_out, ["symbol", "hour"], "left")
    day_start = lit(split.day).cast("date").cast("timestamp_ntz")
    return with_actuals.select(
        "symbol",
        (day_start + col("hour") * seconds(HOUR_SECONDS)).alias("hour_start"),
        zeroifnull("volume").alias("actual_volume"),
        "forecast_volume",
    )


def symbol_behaviour_clusters(
    spark: SparkSession, data_dir: str, kinds: int = 4
) -> DataFrame:
    """Group symbols into ``kinds`` clusters by activity, price level and trade size."""
    profiles = clusters.build_symbol_profiles(
        build_trades(*read_feeds(spark, data_dir))
    )
    return clusters.cluster_symbols(profiles, kinds)


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each price-volume pair.

    The score measures how far the pair's price change, size, ratio and tick interval deviate from
    its symbol's baseline.
    """
    ticks = accepted(union_feeds(*read_feeds(spark, data_dir)))
    return anomalies.score_pairs(deduplicate_and_pair(ticks))


def trend_regime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the drift and duration of uptrend and downtrend regimes, and label every tick."""
    ticks = accepted(read_measure(spark, data_dir, PRICES))
    prices = deduplicate_by_key(ticks).where(is_positive("price"))
    segments = materialize(regimes.split_into_segments(prices, like=ticks))
    return regimes.label(segments, regimes.fit(segments))
