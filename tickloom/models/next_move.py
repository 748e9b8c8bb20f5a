"""Predict the probability that a symbol's next price is higher.

The model is a context tree. It conditions the uptick rate on the last move, then on whether that
move came quickly, and then on the momentum of the preceding moves. Each level is shrunk towards its
parent's estimate to avoid overfitting rare contexts. Training takes a single aggregation.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    lag,
    lead,
    lit,
    signum,
    zeroifnull,
)

from tickloom.feeds import TICK_KEY
from tickloom.functions.clock import date_of, seconds
from tickloom.operators.series import Series

CONTEXT_FEATURES = ("last_move", "came_quickly", "momentum")

_MOMENTUM_MOVES = 4
_QUICK_SECONDS = 60


def build_labelled_examples(
    prices: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Build lagged context features and the ``went_up`` label for each tick with a successor."""

    def build_features(window: WindowSpec) -> dict[str, Column]:
        lags = [
            lag("price", offset).over(window) for offset in range(_MOMENTUM_MOVES + 2)
        ]
        moves = [
            zeroifnull(signum(new - old)).cast("int")
            for new, old in zip(lags, lags[1:])
        ]
        time_gap = col("event_time") - lag("event_time").over(window)
        return {
            "last_move": moves[0],
            "came_quickly": coalesce(time_gap <= seconds(_QUICK_SECONDS), lit(False)),
            "momentum": sum(moves[2:], moves[1]),
            "went_up": lead("price").over(window) > col("price"),
        }

    series = Series.of(prices, like=like)
    features = series.rolling(
        build_features, ["price"], before=_MOMENTUM_MOVES + 1, after=1
    )
    labelled = features.rows.where(col("went_up").isNotNull())
    return labelled.select(
        "seq", *TICK_KEY, date_of().alias("trade_date"), *CONTEXT_FEATURES, "went_up"
    )


def fit(training: DataFrame, prior_weight: float = 100.0) -> dict[str, float]:
    """Estimate the uptick probability for each observed context (fewer than 100 in total)."""
    contexts = training.select(
        explode(array(*_context_paths())).alias("path"), "went_up"
    )
    counts = contexts.groupBy("path").agg(count_if("went_up"), count("*")).collect()
    probabilities = {}
    for path, up_count, total_count in sorted(counts):
        prior = probabilities.get(path.rpartition("/")[0], up_count / total_count)
        probabilities[path] = (up_count + prior_weight * prior) / (
            total_count + prior_weight
        )
    return probabilities


def score(df: DataFrame, probabilities: dict[str, float]) -> DataFrame:
    """Add ``up_probability`` from the most specific known context, defaulting to 0.5."""
    entries = [lit(item) for entry in probabilities.items() for item in entry]
    lookup = create_map(*entries).cast("map<string, double>")
    candidates = [lookup[path] for path in reversed(_context_paths())]
    return df.withColumn("up_probability", coalesce(*candidates, lit(0.5)))


def _context_paths() -> list[Column]:
    """Return context paths from least to most specific, e.g. ``1``, ``1/true``, ``1/true/-2``."""
    parts = [col(name).cast("string") for name in CONTEXT_FEATURES]
    return [concat_ws("/", *parts[: depth + 1]) for depth in range(len(parts))]
