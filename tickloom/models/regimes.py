"""Detect rising and falling price regimes with a two-state hidden Markov model.

Each regime defines the probability that a move of a given size is upward. The sizes themselves are
not modelled, and are normalised by the symbol's typical move so far. One market-wide model thus
fits both low- and high-volatility symbols, and an outlier price counts as at most one large move.

Each series is split into short segments, each stored as one row of arrays. Tasks vectorise the
forward-backward algorithm over thousands of segments, and Baum-Welch sums their statistics, so even
a single symbol is fitted across the whole cluster. Segmenting does not affect the result: a segment
reduces to a 2x2 transfer matrix, and the products of these matrices give the exact forward vector
at the start of each segment and the exact backward vector at its end.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    exp,
    expr,
    flatten,
    inline,
    lit,
    log,
    nullifzero,
    pandas_udf,
    posexplode_outer,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from tickloom.feeds import TICK_KEY
from tickloom.operators.series import Series, running_count, running_sum
from tickloom.session import Stage, materialize, staging

REGIMES = ("falling", "rising")
SEGMENT_TICKS = 256
BLOCK_STRETCHES = 4096

# In units of the typical move: size class upper bounds, and the cap on a move's drift contribution.
_SIZE_LIMITS = (0.6, 1.2, 2.4, np.inf)
_DRIFT_LIMIT = 10.0

# A tick's outcome is a fall of some size class, a rise of some size class, or no move.
_NUM_SIZE_CLASSES = len(_SIZE_LIMITS)
_NO_MOVE = 2 * _NUM_SIZE_CLASSES


@dataclass(frozen=True)
class RegimeModel:
    """Per-regime parameters: rise probability by size class, self-transition probability, drift."""

    rises: np.ndarray = field(
        default_factory=lambda: np.repeat([[0.2], [0.8]], _NUM_SIZE_CLASSES, axis=1)
    )
    stays: np.ndarray = field(default_factory=lambda: np.full(2, 0.88))
    drifts: np.ndarray = field(default_factory=lambda: np.zeros(2))

    @property
    def durations(self) -> np.ndarray:
        """Expected duration of each regime, in ticks."""
        return 1 / (1 - self.stays)


def split_into_segments(
    prices: DataFrame, length: int = SEGMENT_TICKS, like: DataFrame | None = None
) -> DataFrame:
    """Collect ``ticks`` and normalised ``moves`` per symbol and zero-based segment (``stretch``).

    Moves are normalised by the typical move: the running geometric mean of the symbol's non-zero
    absolute log returns.
    """
    log_size = log(nullifzero(F.abs("move")))
    numbered = (
        Series.of(prices.select("seq", *TICK_KEY, "price"), like=like, chained=True)
        .lagged(previous="price")
        .with_columns(move=log("price") - log("previous"))
        .running(
            number=running_count(),
            log_sizes=running_sum(log_size),
            moved=running_sum((col("move") != 0).cast("int")),
        )
        .rows.withColumn("unit", exp(try_divide("log_sizes", "moved")))
    )
    move = zeroifnull(col("move") / col("unit")).alias("move")
    ticks = sort_array(collect_list(struct("event_time", "seq", "price", "unit", move)))
    grouped = numbered.groupBy(
        "symbol", expr(f"(number - 1) div {length}").alias("stretch")
    )
    return grouped.agg(ticks.alias("ticks"), ticks["move"].alias("moves"))


def fit(
    segments: DataFrame, max_passes: int = 300, tolerance: float = 2e-4
) -> RegimeModel:
    """Run Baum-Welch until the log-likelihood per tick improves by less than ``tolerance``."""
    model = RegimeModel()
    prev_log_likelihood = -np.inf
    last_index = _last_segment_index(segments)
    for _ in range(max_passes):
        with staging(segments.sparkSession) as stage:
            stats = _expectation_step(
                _with_boundary_vectors(segments, model, last_index, stage), model
            )
        if stats.empty:
            return model
        model = _maximisation_step(stats)
        log_likelihood = stats["likelihood"].sum() / stats["ticks"].sum()
        if log_likelihood - prev_log_likelihood < tolerance:
            return model
        prev_log_likelihood = log_likelihood
    raise ArithmeticError(f"The regime model did not converge in {max_passes} passes")


def label(segments: DataFrame, model: RegimeModel) -> DataFrame:
    """Label each tick with the most likely regime and its log drift per tick and mean duration."""

    @pandas_udf("ARRAY<DOUBLE>")
    def infer_rising_probs(moves: pd.Series, boundaries: pd.Series) -> pd.Series:
        batch = _SegmentBatch(moves, model)
        rising_probs = batch.smooth(boundaries)[0][..., REGIMES.index("rising")]
        return pd.Series(
            [probs[mask] for probs, mask in zip(rising_probs.T, batch.real.T)]
        )

    with_boundaries = _with_boundary_vectors(
        segments, model, _last_segment_index(segments), materialize
    )
    inferred = with_boundaries.withColumn(
        "rising", infer_rising_probs("moves", "borders")
    )
    ticks = inferred.select("symbol", inline(arrays_zip("ticks", "rising")))
    regime = (col("rising") >= 0.5).cast("int")
    return ticks.select(
        "ticks.seq",
        "symbol",
        "ticks.event_time",
        "ticks.price",
        lit(list(REGIMES))[regime].alias("regime"),
        col("rising").alias("rising_probability"),
        (lit(model.drifts.tolist())[regime] * col("ticks.unit")).alias("regime_drift"),
        lit(model.durations.tolist())[regime].alias("regime_duration"),
    )


class _SegmentBatch:
    """A batch of segments stored as matrices of shape (time steps, segments).

    Only a symbol's last segment can be short. It is padded with zero moves, which are uninformative.
    """

    def __init__(self, moves: pd.Series, model: RegimeModel):
        lengths = moves.map(len).to_numpy()
        self.real = np.arange(lengths.max())[:, None] < lengths
        self.scaled = scaled = np.zeros(self.real.shape)
        scaled.T[self.real.T] = np.concatenate(moves.to_list())
        size_classes = np.searchsorted(_SIZE_LIMITS, np.abs(scaled))
        self.outcomes = np.where(
            scaled == 0, _NO_MOVE, size_classes + _NUM_SIZE_CLASSES * (scaled > 0)
        )
        self._transition = np.diag(model.stays) + np.fliplr(np.diag(1 - model.stays))
        self._emitted = np.vstack([1 - model.rises.T, model.rises.T, np.ones(2)])[
            self.outcomes
        ]

    def transfers(self) -> np.ndarray:
        """Return each segment's transfer matrix: P(moves, end state | start state), up to scale."""
        product = np.eye(2)
        for emission in self._emitted:
            propagated = (product.reshape(-1, 2) @ self._transition).reshape(-1, 2, 2)
            product = propagated * emission[:, None, :]
            product /= product.sum(axis=(1, 2), keepdims=True)
        return product.reshape(-1, 4)

    def smooth(
        self, boundaries: pd.Series
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the state posteriors, self-transition posteriors and log-likelihood per step."""
        transition = self._transition
        shape = self._emitted.shape
        forward = np.empty((shape[0] + 1, *shape[1:]))
        backward = np.empty(shape)
        forward[0], backward[-1] = np.hsplit(np.stack(boundaries), 2)
        evidence = np.empty(self.outcomes.shape)
        for step, emission in enumerate(self._emitted):
            joint = forward[step] @ transition * emission
            evidence[step] = joint[:, 0] + joint[:, 1]
            forward[step + 1] = joint / evidence[step][:, None]
        scaled_emissions = self._emitted / evidence[..., None]
        for step in range(len(scaled_emissions) - 1, 0, -1):
            backward[step - 1] = (
                scaled_emissions[step] * backward[step]
            ) @ transition.T
        self_transitions = (
            forward[:-1] * transition.diagonal() * scaled_emissions * backward
        )
        posteriors = forward[1:] * backward
        total = posteriors[..., :1] + posteriors[..., 1:]
        return posteriors / total, self_transitions / total, np.log(evidence)


def _last_segment_index(segments: DataFrame) -> int:
    return segments.agg(F.max("stretch")).first()[0] or 0


def _with_boundary_vectors(
    segments: DataFrame, model: RegimeModel, last_index: int, stage: Stage
) -> DataFrame:
    """Add ``borders``: the forward vector before each segment and the backward vector after it."""

    @pandas_udf("ARRAY<DOUBLE>")
    def compute_transfers(moves: pd.Series) -> pd.Series:
        return pd.Series(list(_SegmentBatch(moves, model).transfers()))

    transfers = segments.select(
        "symbol", "stretch", compute_transfers("moves").alias("transfer")
    )
    return segments.join(
        _compute_boundary_vectors(transfers, last_index, stage), ["symbol", "stretch"]
    )


def _compute_boundary_vectors(
    transfers: DataFrame, last_index: int, stage: Stage
) -> DataFrame:
    """Compute boundary vectors by multiplying the transfer matrices in blocks.

    Long series are handled recursively, with each block treated as a segment at the next level.
    """

    def multiply_normalised(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        product = left @ right
        return product / product.sum()

    def propagate_boundaries(block: np.ndarray, outer: np.ndarray) -> list[np.ndarray]:
        matrices = block.reshape(-1, 2, 2)
        forward = accumulate(matrices[:-1], multiply_normalised, initial=outer[:2])
        backward = accumulate(
            matrices[:0:-1].transpose(0, 2, 1), multiply_normalised, initial=outer[2:]
        )
        return list(np.hstack([list(forward), list(backward)[::-1]]))

    @pandas_udf("ARRAY<DOUBLE>")
    def reduce_blocks(blocks: pd.Series) -> pd.Series:
        return blocks.map(
            lambda block: reduce(multiply_normalised, block.reshape(-1, 2, 2)).ravel()
        )

    @pandas_udf("ARRAY<ARRAY<DOUBLE>>")
    def expand_boundaries(blocks: pd.Series, boundaries: pd.Series) -> pd.Series:
        return pd.Series(map(propagate_boundaries, blocks, boundaries))

    sorted_transfers = sort_array(collect_list(struct("stretch", "transfer")))[
        "transfer"
    ]
    block = expr(f"stretch div {BLOCK_STRETCHES}").alias("block")
    blocks = transfers.groupBy("symbol", block).agg(
        flatten(sorted_transfers).alias("matrices")
    )
    if last_index < BLOCK_STRETCHES:
        blocks = blocks.withColumn("borders", lit([0.5] * 4))
    else:
        blocks = stage(blocks)
        block_transfers = blocks.select(
            "symbol", "block", reduce_blocks("matrices")
        ).toDF(*transfers.columns)
        block_boundaries = _compute_boundary_vectors(
            block_transfers, last_index // BLOCK_STRETCHES, stage
        ).toDF("symbol", "block", "borders")
        blocks = blocks.join(block_boundaries, ["symbol", "block"])
    exploded = posexplode_outer(expand_boundaries("matrices", "borders")).alias(
        "place", "borders"
    )
    return blocks.select("symbol", "block", exploded).selectExpr(
        "symbol", f"block * {BLOCK_STRETCHES} + place AS stretch", "borders"
    )


_OUTCOME_COLUMNS = [f"outcome_{i}" for i in range(_NO_MOVE)]
_STAT_COLUMNS = ["ticks", "continued", "drift", "likelihood", *_OUTCOME_COLUMNS]


def _expectation_step(segments: DataFrame, model: RegimeModel) -> pd.DataFrame:
    """Compute the sufficient statistics for Baum-Welch, one row per regime."""

    def compute_partial_stats(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            batch = _SegmentBatch(chunk["moves"], model)
            smoothed = batch.smooth(chunk["borders"])
            posteriors, self_transitions, log_likelihood = (
                part[batch.real] for part in smoothed
            )
            drift = batch.scaled[batch.real].clip(-_DRIFT_LIMIT, _DRIFT_LIMIT)
            outcomes = batch.outcomes[batch.real]
            counts = [
                np.bincount(outcomes, weights, _NO_MOVE)[:_NO_MOVE]
                for weights in posteriors.T
            ]
            sums = [
                posteriors.sum(0),
                self_transitions.sum(0),
                drift @ posteriors,
                log_likelihood @ posteriors,
                counts,
            ]
            yield pd.DataFrame(
                np.column_stack(sums), columns=_STAT_COLUMNS
            ).reset_index(names="regime")

    schema = ", ".join(["regime BIGINT", *(f"{name} DOUBLE" for name in _STAT_COLUMNS)])
    partial_stats = segments.select("moves", "borders").mapInPandas(
        compute_partial_stats, schema
    )
    regime_stats = sorted(partial_stats.groupBy("regime").sum(*_STAT_COLUMNS).collect())
    return pd.DataFrame(regime_stats, columns=["regime", *_STAT_COLUMNS])


def _maximisation_step(stats: pd.DataFrame) -> RegimeModel:
    """Re-estimate the model parameters from the sufficient statistics.

    The default model is a prior with a pseudocount of one, so probabilities never reach 0 or 1.
    """
    prior = RegimeModel()
    falls, rises = np.hsplit(stats[_OUTCOME_COLUMNS].to_numpy(), 2)
    ticks, self_transitions, drift = stats[["ticks", "continued", "drift"]].to_numpy().T
    order = np.argsort(drift / (ticks + 1))
    return RegimeModel(
        rises=((rises + prior.rises) / (rises + falls + 1))[order],
        stays=((self_transitions + prior.stays) / (ticks + 1))[order],
        drifts=(drift / (ticks + 1))[order],
    )
