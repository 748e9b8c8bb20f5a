"""Row utilities that tolerate null ids, duplicate rows and extra columns.

Operators that preserve their input columns pack them into a ``row`` struct to avoid name collisions
with intermediate columns, and identify rows by a content hash (``digest``) rather than by id.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from tickloom.session import get_setting

TASK_BYTES = 256 << 20
MAX_TASKS = 1 << 20

_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_COPIES_PER_BLOCK = 4096


def digest(*columns: Column | str) -> Column:
    """Return a non-null 128-bit content hash of the given columns."""
    checksum = sha2(to_json(struct(*columns), _LOSSLESS_JSON_OPTIONS), 256)
    # Coalesce marks the column non-nullable, so joins do not recompute the hash for a null check.
    return coalesce(unhex(substring(checksum, 1, 32)), lit(b"")).alias("digest")


def replicate_rows(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each distinct row by its ``copies`` in ``plan``, joined on ``digest("*")``."""
    distinct_df = df.select(digest("*"), struct("*").alias("row")).dropDuplicates(
        ["digest"]
    )
    joined_df = distinct_df.join(plan.select("digest", "copies"), "digest")
    return repeat(joined_df, "copies").select("row.*")


def repeat(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, adding a zero-based ``copy`` index.

    Large repeat counts are split into blocks and repartitioned to avoid skew.
    """
    last = col(count_col).cast("long") - 1
    step = lit(_COPIES_PER_BLOCK).cast("long")
    blocks = df.where(last >= 0).withColumn(
        "_from", explode(sequence(lit(0), last, step))
    )
    balanced_df = blocks.where(last < step).union(
        blocks.where(last >= step).repartition("_from")
    )
    copy_indices = sequence("_from", least(col("_from") + step - 1, last))
    return balanced_df.withColumn("copy", explode(copy_indices)).drop("_from")


def required_task_count(spark: SparkSession, total_bytes: int) -> int:
    """One task for every ``TASK_BYTES`` of text, or as ``spark.tickloom.taskBytes`` says."""
    return min(
        math.ceil(total_bytes / int(get_setting(spark, "taskBytes") or TASK_BYTES)),
        MAX_TASKS,
    )


def shuffle_by(df: DataFrame, key: str, total_bytes: int) -> DataFrame:
    """Repartition by ``key``, exceeding the session's partition count if the data size needs it."""
    required_partitions = required_task_count(df.sparkSession, total_bytes)
    default_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(required_partitions, key)
        if required_partitions > default_partitions
        else df.repartition(key)
    )


def hash_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` distinct rows, regardless of partitioning."""
    row_hash = xxhash64(*df.columns)
    # Pre-filter by hash so that each task does not send its own ``max_rows`` rows to the limit.
    fraction = (2 * max_rows + 20) / max(df.count(), 1)
    filtered_df = df.where(shiftrightunsigned(row_hash, 1) <= fraction * 2.0**63)
    return filtered_df.distinct().orderBy(row_hash).limit(max_rows)


def partition_offsets(df: DataFrame, size: Column) -> DataFrame:
    """Return each partition's offset, ``part_start``: the total size of all preceding partitions.

    ``part`` is a Spark partition id, so the result has at most one row per task in a stage.
    """
    totals = df.groupBy("part").agg(F.sum(size).alias("total"))
    running_total = F.sum("total").over(Window.orderBy("part"))
    return totals.select("part", (running_total - col("total")).alias("part_start"))
