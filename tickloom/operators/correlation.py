"""Exact pairwise correlation of hourly returns, without materialising a row per symbol pair.

Symbols are hashed into blocks, and each pair of blocks forms a *tile*. A task computes a tile's
correlation matrix with a few matrix products and emits only the candidate results, a few rows per
symbol. The cost is inherently quadratic in symbols, but independent of the number of ticks.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.functions.clock import (
    EPOCH,
    HOUR_SECONDS,
    timestamp_ntz_lit,
    seconds_between,
)
from tickloom.operators.components import find_connected_components
from tickloom.operators.market import top_per_group
from tickloom.operators.skew import join_lookup
from tickloom.session import materialize

MIN_SHARED_HOURS = 20
BLOCK_SYMBOLS = 512

# Correlations are rounded before comparison so that floating-point noise does not affect results.
_DECIMALS = 6

Reducer = Callable[[np.ndarray, np.ndarray, np.ndarray], pd.DataFrame]


def build_return_vectors(returns: DataFrame) -> DataFrame:
    """Collect each symbol's ``returns`` and their ``hours`` since the epoch, in time order."""
    hour = (
        seconds_between(timestamp_ntz_lit(EPOCH), col("hour_start")) / HOUR_SECONDS
    ).cast("int")
    entry = when(
        col("hour_return").isNotNull(), struct(hour.alias("hour"), "hour_return")
    )
    vectors = returns.groupBy("symbol").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    return vectors.select(
        "symbol",
        col("entries.hour").alias("hours"),
        col("entries.hour_return").alias("returns"),
    )


def as_matrix(
    vectors: pd.DataFrame, hours: np.ndarray, fill_value: float
) -> np.ndarray:
    """Convert return vectors to a dense (symbols, hours) matrix. ``hours`` must be sorted."""
    matrix = np.full((len(vectors), len(hours)), fill_value)
    rows = np.repeat(np.arange(len(vectors)), vectors["hours"].map(len))
    columns = np.searchsorted(hours, np.concatenate(vectors["hours"].to_list()))
    matrix[rows, columns] = np.concatenate(vectors["returns"].to_list())
    return matrix


def find_top_correlated_peers(
    returns: DataFrame,
    top_n: int = 5,
    min_overlap: int = MIN_SHARED_HOURS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Return each symbol's ``top_n`` peers by highest correlation, breaking ties by name."""

    def select_top_peers(
        symbols: np.ndarray, corr: np.ndarray, overlap: np.ndarray
    ) -> pd.DataFrame:
        scores = corr.round(_DECIMALS)
        columns = np.argsort(-scores, axis=1, kind="stable")[:, :top_n]
        idx = np.repeat(np.arange(len(symbols)), columns.shape[1]), columns.ravel()
        peers = {
            "symbol": symbols[idx[0]],
            "peer_symbol": symbols[idx[1]],
            "score": scores[idx],
        }
        return (
            pd.DataFrame(peers)
            .assign(correlation=corr[idx], shared_hours=overlap[idx])
            .dropna()
        )

    schema = "symbol STRING, peer_symbol STRING, score DOUBLE, correlation DOUBLE, shared_hours BIGINT"
    vectors = materialize(build_return_vectors(returns))
    candidates = _reduce_tiles(
        vectors, select_top_peers, schema, min_overlap, block_symbols
    )
    order_by = [desc("score"), "peer_symbol"]
    ranked = top_per_group(candidates, ["symbol"], order_by, top_n, "peer_rank")
    return ranked.select(
        "symbol", "peer_rank", "peer_symbol", "correlation", "shared_hours"
    )


def find_correlated_groups(
    returns: DataFrame,
    threshold: float = 0.75,
    min_overlap: int = MIN_SHARED_HOURS,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Group symbols into connected components, linking pairs with correlation >= ``threshold``."""

    def build_edges(
        symbols: np.ndarray, corr: np.ndarray, _: np.ndarray
    ) -> pd.DataFrame:
        roots = _label_components(corr.round(_DECIMALS) >= threshold)
        non_root = roots != np.arange(len(symbols))
        return pd.DataFrame(
            {"node": symbols[non_root], "root": symbols[roots[non_root]]}
        )

    vectors = materialize(build_return_vectors(returns))
    schema = "node STRING, root STRING"
    edges = _reduce_tiles(vectors, build_edges, schema, min_overlap, block_symbols)
    members = find_connected_components(edges).toDF("symbol", "group_symbol")
    sizes = members.groupBy("group_symbol").agg((count("*") + 1).alias("group_size"))
    grouped = join_lookup(
        members, sizes, ["group_symbol"], spread_by=["symbol"]
    ).unionByName(sizes.withColumn("symbol", col("group_symbol")))
    return vectors.join(grouped, "symbol", "left").select(
        "symbol",
        coalesce("group_symbol", "symbol").alias("group_symbol"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _reduce_tiles(
    vectors: DataFrame,
    reducer: Reducer,
    schema: str,
    min_overlap: int,
    block_symbols: int,
) -> DataFrame:
    """Apply ``reducer`` to each tile's sorted symbols, correlations and overlapping hour counts.

    Both matrices are symmetric. A correlation is NaN if it is undefined or belongs to another tile.
    """

    def reduce_tile(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("symbol")
        values = as_matrix(
            tile, np.unique(np.concatenate(tile["hours"].to_list())), np.nan
        )
        left = np.flatnonzero(tile["block"] == tile["left_block"])
        right = np.flatnonzero(tile["block"] == tile["right_block"])
        corr = np.full((len(tile), len(tile)), np.nan)
        overlap = np.zeros(corr.shape, dtype=np.int64)
        pairs = np.ix_(left, right)
        corr[pairs], overlap[pairs] = _pearson(values[left], values[right], min_overlap)
        np.fill_diagonal(corr, np.nan)
        symmetric = np.fmax(corr, corr.T), np.maximum(overlap, overlap.T)
        return reducer(tile["symbol"].to_numpy(), *symmetric)

    eligible = vectors.where(size("hours") >= min_overlap)
    num_blocks = max(1, math.ceil(eligible.count() / block_symbols))
    tile_keys = {
        "left_block": least("block", "other"),
        "right_block": greatest("block", "other"),
    }
    return (
        eligible.withColumn("block", pmod(F.hash("symbol"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(tile_keys)
        # Tiles are small but compute-heavy, so set a partition count to prevent AQE coalescing.
        .repartition(
            min(num_blocks * (num_blocks + 1) // 2, 4 * _default_parallelism(vectors)),
            *tile_keys
        )
        .groupBy(*tile_keys)
        .applyInPandas(reduce_tile, schema)
    )


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _pearson(
    left: np.ndarray, right: np.ndarray, min_overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Correlate each left row with each right row over the columns where neither is NaN."""
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float)
    x = np.nan_to_num(left - np.nanmean(left, axis=1, keepdims=True))
    y = np.nan_to_num(right - np.nanmean(right, axis=1, keepdims=True))
    overlap = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_xx = (x * x) @ has_y.T
    sum_yy = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_xx - sum_x**2 / overlap
        sq_dev_y = sum_yy - sum_y**2 / overlap
        corr = (x @ y.T - sum_x * sum_y / overlap) / np.sqrt(sq_dev_x * sq_dev_y)
    corr[overlap < min_overlap] = np.nan

    # The sums above suffer catastrophic cancellation if a series is near-constant on the overlap.
    near_constant = (sq_dev_x <= 1e-4 * sum_xx) | (sq_dev_y <= 1e-4 * sum_yy)
    unstable = near_constant & (overlap >= min_overlap)
    for row in np.flatnonzero(unstable.any(axis=1)):
        corr[row, unstable[row]] = _centred_pearson(left[row], right[unstable[row]])
    return corr.clip(-1, 1), overlap


def _centred_pearson(row: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Correlate ``row`` with each of ``others``, centring each pair on its overlapping columns.

    The result is NaN where either side is constant.
    """
    missing = np.isnan(row) | np.isnan(others)
    sides = [np.where(missing, np.nan, side) for side in (row, others)]
    has_variance = [np.nanmin(side, axis=1) < np.nanmax(side, axis=1) for side in sides]
    x, y = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True)) for side in sides
    )
    scale = np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)
    return (x * y).sum(axis=1) / np.where(
        has_variance[0] & has_variance[1], scale, np.nan
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the minimum node in its component."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
