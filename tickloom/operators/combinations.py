"""Skew handling for many-to-many joins.

Spark splits skewed join partitions by input size. A key with ten thousand rows on each side is
small in bytes, yet produces a hundred million rows in one task. Such hot keys are detected by
sampling and salted on a 2D grid: each left row is hashed to a grid row, each right row to a grid
column, and every tile is joined independently. All other keys use a regular join, which is the
whole plan if there are no hot keys.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickloom.operators.skew import HOT_SLICES, MAX_SLICE_ROWS, MAX_SLICES, HotKeys
from tickloom.session import get_setting

_SAMPLES_PER_SIDE = 16


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    like: DataFrame | None = None
) -> DataFrame:
    """Inner join on ``keys``, salting hot keys to distribute their output across tasks.

    Both sides are sampled eagerly. If the left is expensive to compute, pass a cheaper DataFrame
    with a similar key distribution as ``like``. Salts hash the whole row, so rows should have an id.
    """
    # Equal keys have equal hashes only if their types are the same.
    key_schema = left.select(*keys).union(right.select(*keys)).schema
    key_casts = {
        field.name: col(field.name).cast(field.dataType) for field in key_schema
    }
    left = left.withColumns(key_casts)
    right = right.withColumns(key_casts)
    row_plan, col_plan = _plan_salt_grids(
        left if like is None else like.withColumns(key_casts), right, keys
    )
    if not row_plan:
        return left.join(right, list(keys))
    salted_keys = [*keys, "_row", "_column"]
    num_tiles = sum(
        count * col_plan.slices[key] for key, count in row_plan.slices.items()
    )

    def add_salts(
        df: DataFrame, hashed: tuple[str, HotKeys], replicated: tuple[str, HotKeys]
    ) -> DataFrame:
        (hash_col, hash_plan), (replica_col, replica_plan) = hashed, replicated
        return (
            df.where(hash_plan.is_hot)
            .withColumn(hash_col, pmod(F.hash(*df.columns), hash_plan.salts))
            .withColumn(replica_col, explode(sequence(lit(0), replica_plan.salts - 1)))
            # An explicit partition count stops AQE from coalescing tiles, whose input is small.
            .repartition(min(num_tiles, MAX_SLICES), *salted_keys)
        )

    row_salt = ("_row", row_plan)
    col_salt = ("_column", col_plan)
    salted_join = add_salts(left, row_salt, col_salt).join(
        add_salts(right, col_salt, row_salt).hint("merge"), salted_keys
    )
    regular_join = left.where(~row_plan.is_hot).join(
        right.where(~row_plan.is_hot), list(keys)
    )
    return regular_join.unionByName(salted_join.drop("_row", "_column"))


def _plan_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[HotKeys, HotKeys]:
    """Find keys whose join output spans several tiles and return their salt counts per side."""
    rows_per_tile = int(get_setting(left.sparkSession, "sliceRows") or MAX_SLICE_ROWS)
    fraction = min(1.0, _SAMPLES_PER_SIDE / math.sqrt(rows_per_tile))
    left_sample, right_sample = (
        df.sample(fraction=fraction, seed=side).select(
            xxhash64(*keys).alias("key"), lit(side)
        )
        for side, df in enumerate((left, right))
    )
    sampled = left_sample.union(right_sample).toDF("key", "side").groupBy("key")
    counts = (greatest(count_if(col("side") == n) / fraction, lit(1.0)) for n in (0, 1))
    output_rows = col("lefts") * col("rights")
    hot_keys = (
        sampled.agg(*counts)
        .toDF("key", "lefts", "rights")
        .where(output_rows > HOT_SLICES * rows_per_tile)
        .orderBy(output_rows.desc())
        .limit(MAX_SLICES // HOT_SLICES)
        .collect()
    )
    rows_per_tile = max(
        rows_per_tile, math.ceil(sum(a * b for _, a, b in hot_keys) / MAX_SLICES)
    )
    row_salts, col_salts = {}, {}
    for key, left_count, right_count in hot_keys:
        num_tiles = math.ceil(left_count * right_count / rows_per_tile)
        # Square tiles minimise row replication.
        row_salts[key] = min(
            math.ceil(left_count / math.sqrt(rows_per_tile)), num_tiles
        )
        col_salts[key] = math.ceil(num_tiles / row_salts[key])
    return HotKeys(tuple(keys), row_salts, rows_per_tile), HotKeys(
        tuple(keys), col_salts, rows_per_tile
    )
