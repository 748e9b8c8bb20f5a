"""Data skew handling: hot key detection, salted joins and shuffle partition sizing."""

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from tickloom.session import get_setting

# A key is hot if it has more than one core's share of the rows, with that share capped at 1/8.
# Hot keys are split into slices of a quarter of that share, within the limits below. MAX_SLICES
# takes precedence because it bounds all collected and broadcast data.
MAX_SLICES = 65_536
MIN_SLICE_ROWS = 10_000
MAX_SLICE_ROWS = 2_000_000
HOT_SLICES = 4

# Target average rows per task when sorting or grouping full tick rows. Spark sizes tasks by
# compressed bytes, but a tick takes 20 times that space in a sort and downstream hash tables.
TASK_ROWS = 250_000

_MIN_CORES = 8
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class HotKeys:
    """Hot keys, identified by hash, with an estimated slice count for each.

    The estimates come from a sample. They only affect how work is distributed, never the results.
    """

    keys: tuple[str, ...]
    slices: Mapping[int, int]
    slice_rows: int
    total_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.slices)

    @property
    def key_hash(self) -> Column:
        return expr(_hash_sql(self.keys))

    @property
    def is_hot(self) -> Column:
        return isin_integers(_hash_sql(self.keys), self.slices)

    @property
    def salts(self) -> Column:
        """The number of salt buckets for a key: its slice count rounded up to a power of two."""
        keys_by_salt_count = defaultdict(list)
        for key, num_slices in self.slices.items():
            keys_by_salt_count[1 << (num_slices - 1).bit_length()].append(key)
        cases = [
            when(isin_integers(_hash_sql(self.keys), keys), n)
            for n, keys in keys_by_salt_count.items()
        ]
        return coalesce(*cases, lit(1))


def isin_integers(expression: str, values: Collection[int]) -> Column:
    """Build an ``IN`` predicate for thousands of integers in one JVM call, not one per value."""
    literals = ", ".join(f"{value}L" for value in sorted(values))
    return expr(f"{expression} IN ({literals})") if values else lit(False)


def _hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})" if keys else "0L"


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    slice_rows: int | None = None,
    *,
    longest: int | None = None,
) -> HotKeys:
    """Detect hot keys by estimating row counts from a sample of the key columns.

    The slice size is derived from the total row count unless overridden by
    ``spark.tickloom.sliceRows`` or ``slice_rows``, in that order of precedence. Without an
    override, a key with more than ``longest`` rows is hot regardless of its share of the total.
    """
    spark = df.sparkSession
    size_override = get_setting(spark, "sliceRows") or slice_rows
    size_limit = longest // HOT_SLICES if longest else MAX_SLICE_ROWS
    min_size, max_size = (
        (int(size_override), int(size_override))
        if size_override
        else (MIN_SLICE_ROWS, size_limit)
    )
    fraction = min(1.0, _SAMPLES_PER_SLICE / min_size)
    top_keys_df = (
        df.sample(fraction, seed=0)
        .selectExpr(f"{_hash_sql(keys)} AS key_hash")
        .rollup("key_hash")
        .agg((count("*") / fraction).alias("size"))
        .where(col("size") > HOT_SLICES * min_size)
        .orderBy(desc("size"))
        .limit(MAX_SLICES // HOT_SLICES)
    )
    row_counts = dict(top_keys_df.collect())
    total_rows = row_counts.pop(None, 0)
    rows_per_core = total_rows / max(_MIN_CORES, spark.sparkContext.defaultParallelism)
    slice_size = math.ceil(
        max(
            min_size, min(rows_per_core / HOT_SLICES, max_size), total_rows / MAX_SLICES
        )
    )
    slice_counts = {
        key: math.ceil(n / slice_size)
        for key, n in row_counts.items()
        if n > HOT_SLICES * slice_size
    }
    return HotKeys(tuple(keys), slice_counts, slice_size, math.ceil(total_rows))


def get_rows_per_task(spark: SparkSession) -> int:
    """``TASK_ROWS``, or what the setting ``spark.tickloom.taskRows`` says."""
    return int(get_setting(spark, "taskRows") or TASK_ROWS)


def required_shuffle_partitions(spark: SparkSession, total_rows: int) -> int | None:
    """Return the shuffle partition count for ``total_rows``, or None if the default is enough.

    Spark never increases the configured partition count, and may coalesce down to one per core.
    """
    required = min(math.ceil(total_rows / get_rows_per_task(spark)), MAX_SLICES)
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        required
        if required > min(configured, spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], total_rows: int
) -> DataFrame:
    """Repartition to keep tasks small in an aggregation or join on keys with few rows each.

    For large inputs this replaces the operation's own shuffle. Small inputs are returned unchanged.
    """
    num_partitions = required_shuffle_partitions(df.sparkSession, total_rows)
    return df.repartition(num_partitions, *keys) if num_partitions else df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise it cannot split a skewed join whose
    other side is an aggregate, so hot-key rows are salted by the ``spread_by`` columns and only
    those keys' lookup rows are replicated. ``how`` must be an inner or left join type.
    ``df`` is sampled eagerly unless its ``hot`` keys are provided.
    """
    if hot is None:
        hot = find_hot_keys(df, join_keys)
    if not hot:
        return df.join(lookup_df, list(join_keys), how)
    salted_df = df.withColumn("_salt", pmod(F.hash(*spread_by), hot.salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), hot.salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
