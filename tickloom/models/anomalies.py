"""Per-symbol anomaly detection for trades.

Each trade has four features. Their centre and scale are estimated per symbol from quantiles, and
their covariance from clipped values, so the model is robust to the outliers it is meant to detect.
The score is the Mahalanobis distance, which flags both extreme individual features and unusual
combinations of otherwise normal prices and volumes.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    log,
    log1p,
    nullifzero,
    percentile_approx,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tickloom.feeds import TICK_KEY
from tickloom.functions.clock import seconds_between
from tickloom.functions.numbers import finite_or_null, is_positive
from tickloom.operators.series import Series
from tickloom.operators.skew import join_lookup
from tickloom.session import materialize

FEATURES = ("price_move", "trade_size", "ratio", "spacing")

# Weight of the market-wide prior in each symbol's model, as a pseudo-count of trades.
_PRIOR_TRADES = 20
# The distance between the 5th and the 95th percentile of a standard normal distribution.
_NORMAL_SPAN = 3.29
_CLIP = 3.0


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Score all pairs using a model fitted to those with a finite, positive price and volume.

    Other pairs have no finite logarithm, so they get an infinite score and a ``main_feature`` that
    names the invalid measure.
    """
    measures = [finite_or_null(name).alias(name) for name in ("price", "volume")]
    pairs = materialize(pairs.select(*TICK_KEY, *measures))
    valid_price, valid_volume = (
        is_positive(name).eqNullSafe(True) for name in ("price", "volume")
    )
    anomaly_cols = {
        "anomaly_score": lit(float("inf")),
        "main_feature": when(valid_price, "unusable_volume").otherwise(
            "unusable_price"
        ),
        "is_anomaly": lit(True),
    }
    scored = score_trades(pairs.where(valid_price & valid_volume))
    return scored.unionByName(
        pairs.where(~(valid_price & valid_volume)).withColumns(anomaly_cols)
    )


def score_trades(trades: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return each trade's ``anomaly_score``, most extreme feature and ``is_anomaly`` flag."""
    series = Series.of(
        trades.select(*TICK_KEY, "price", "volume"), order=["event_time"]
    )
    features = materialize(_build_features(series))

    def join_model(df: DataFrame, model: DataFrame) -> DataFrame:
        lookup = materialize(model)
        return join_lookup(
            df, lookup, ["symbol"], spread_by=["event_time"], hot=series.hot
        )

    standardised = join_model(features, _compute_feature_stats(features)).withColumns(
        {
            name: zeroifnull((col(name) - col(f"{name}_centre")) / col(f"{name}_scale"))
            for name in FEATURES
        }
    )
    df = join_model(standardised, _cholesky_factors(standardised))
    for i, name in enumerate(FEATURES):
        explained = sum(
            (_factor_column(i, j) * col(f"white_{j}") for j in range(i)), lit(0.0)
        )
        df = df.withColumn(f"white_{i}", (col(name) - explained) / _factor_column(i, i))
    distance = sqrt(sum(col(f"white_{i}") ** 2 for i in range(len(FEATURES))))
    magnitudes = [
        struct(F.abs(n).alias("size"), lit(n).alias("name")) for n in FEATURES
    ]
    return df.select(
        *TICK_KEY,
        "price",
        "volume",
        distance.alias("anomaly_score"),
        greatest(*magnitudes)["name"].alias("main_feature"),
        (distance > threshold).alias("is_anomaly"),
    )


def _build_features(series: Series) -> DataFrame:
    """Build log-scale features. A symbol's first trade has null ``price_move`` and ``spacing``."""
    lagged = series.lagged(previous_price="price", previous_time="event_time").rows
    gap_seconds = seconds_between(col("previous_time"), col("event_time")).cast(
        "double"
    )
    # Volatility scales with the square root of time, so larger moves are expected after long gaps.
    scaled_return = (log("price") - log("previous_price")) / sqrt(1 + gap_seconds / 60)
    exprs = (
        scaled_return,
        log("volume"),
        log("price") - log("volume"),
        log1p(gap_seconds),
    )
    feature_cols = [expr.alias(name) for name, expr in zip(FEATURES, exprs)]
    return lagged.select(*TICK_KEY, "price", "volume", *feature_cols)


def _compute_feature_stats(features: DataFrame) -> DataFrame:
    """Compute each feature's median and scale per symbol.

    The scale is shrunk towards the market-wide median, more strongly for symbols with few trades.
    """
    quantiles = [
        percentile_approx(n, [0.05, 0.5, 0.95], 1000).alias(n) for n in FEATURES
    ]
    stats = materialize(
        features.groupBy("symbol").agg(count("*").alias("trades"), *quantiles)
    )
    scales = {name: (col(name)[2] - col(name)[0]) / _NORMAL_SPAN for name in FEATURES}
    median_scales = [
        percentile_approx(nullifzero(scale), 0.5) for scale in scales.values()
    ]
    market_scales = stats.agg(*median_scales).first()
    weight = col("trades") / (col("trades") + _PRIOR_TRADES)
    columns = []
    for (name, scale), prior_scale in zip(scales.items(), market_scales):
        shrunk_scale = weight * zeroifnull(scale) + (1 - weight) * (prior_scale or 1.0)
        columns += [
            col(name)[1].alias(f"{name}_centre"),
            shrunk_scale.alias(f"{name}_scale"),
        ]
    return stats.select("symbol", *columns)


def _cholesky_factors(standardised: DataFrame) -> DataFrame:
    """Compute the Cholesky factor of each symbol's second moments, shrunk towards the identity."""
    clipped = [greatest(least(name, lit(_CLIP)), lit(-_CLIP)) for name in FEATURES]
    tril_indices = [
        (i, j) for j, i in combinations_with_replacement(range(len(FEATURES)), 2)
    ]
    total_weight = count("*") + _PRIOR_TRADES
    moments = [
        (
            (F.sum(clipped[i] * clipped[j]) + _PRIOR_TRADES * (i == j)) / total_weight
        ).alias(f"m{i}{j}")
        for i, j in tril_indices
    ]
    model = standardised.groupBy("symbol").agg(*moments)
    for i, j in tril_indices:
        partial_sum = sum(
            (_factor_column(i, k) * _factor_column(j, k) for k in range(j)), lit(0.0)
        )
        residual = col(f"m{i}{j}") - partial_sum
        entry = sqrt(residual) if i == j else residual / _factor_column(j, j)
        model = model.withColumn(f"factor_{i}{j}", entry)
    return model.select("symbol", *[_factor_column(i, j) for i, j in tril_indices])


def _factor_column(row: int, column: int) -> Column:
    return col(f"factor_{row}{column}")
