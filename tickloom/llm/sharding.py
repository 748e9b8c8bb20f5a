"""Split a corpus into size-bounded shards by extendible hashing, using only built-in functions.

A bucket holds the rows whose hash starts with its prefix. Starting from a single bucket, only
buckets that exceed the byte limit are split on the next hash bit (Fagin et al., "Extendible
Hashing", 1979). As the corpus grows, every shard still within the limit therefore keeps its name
and its rows.

A row's size is the UTF-8 length of its text, or 0 for null. The leading hash bits come from the id
and the rest from the text, so rows with a null or duplicate id share a shard only while they fit.
Oversized buckets of rows with identical hashes spill into numbered overflow shards. Documents are
never split, so a shard exceeds the limit only if it holds a single oversized document. Every input
row is assigned to exactly one shard.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    lpad,
    octet_length,
    right,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickloom.llm.rows import shuffle_by
from tickloom.session import materialize

HASH_BITS = 63
MAX_BROADCAST_BUCKETS = 500_000

_TEXT_BITS = 27
_BITS_PER_PASS = 9


def assign_shards(
    docs: DataFrame, max_bytes: int, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each input row as a ``row`` struct with ``n_bytes``, ``shard`` and bucket ``depth``.

    A shard name is ``h`` followed by its prefix bits, plus a suffix for overflow shards.
    """
    return _assign_with_total_bytes(docs, max_bytes, id_col, text_col)[0]


def write_shards(
    docs: DataFrame,
    path: str,
    max_bytes: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write one Parquet file per shard to a new directory and return the rows read back from it.

    Files are written to ``<path>/shard=<name>/`` with the columns of ``assign_shards``.
    """
    sharded_df, total_bytes = _assign_with_total_bytes(
        docs, max_bytes, id_col, text_col
    )
    shuffle_by(sharded_df, "shard", total_bytes).write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return read_shards(docs.sparkSession, path, sharded_df.schema)


def read_shards(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a sharded corpus. Filtering on ``shard`` prunes the scan to that shard's file."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def _assign_with_total_bytes(
    docs: DataFrame, max_bytes: int, id_col: str, text_col: str
) -> tuple[DataFrame, int]:
    """Return the rows with their shard assignments, and their total size in bytes."""
    if max_bytes < 1:
        raise ValueError("A shard needs room for at least one byte")
    rows = docs.select(
        struct("*").alias("row"),
        _row_hash(id_col, text_col).alias("hash"),
        coalesce(octet_length(text_col), lit(0)).cast("long").alias("n_bytes"),
    )
    buckets = _split_buckets(materialize(rows.drop("row")), max_bytes)
    totals = buckets.agg(F.count("*"), count_if("oversized"), F.sum("bytes"))
    bucket_count, oversized_count, total_bytes = totals.first()
    sharded_df = _join_buckets(rows, buckets.drop("bytes"), bucket_count).withColumn(
        "shard", _shard_name()
    )
    if oversized_count:
        overflow_df = _assign_overflow_shards(sharded_df.where("oversized"), max_bytes)
        sharded_df = sharded_df.where(~col("oversized")).unionByName(overflow_df)
    return sharded_df.select("row", "n_bytes", "depth", "shard"), total_bytes or 0


def _row_hash(id_col: str, text_col: str) -> Column:
    id_hash = shiftrightunsigned(xxhash64(id_col), 64 - HASH_BITS + _TEXT_BITS)
    text_hash = shiftrightunsigned(xxhash64(id_col, text_col), 64 - _TEXT_BITS)
    return shiftleft(id_hash, _TEXT_BITS).bitwiseOR(text_hash)


def _prefix(depth: int) -> Column:
    return shiftright("hash", HASH_BITS - depth)


def _shard_name() -> Column:
    bits = right(lpad(F.bin("prefix"), HASH_BITS, "0"), "depth")
    return concat(lit("h"), bits)


def _split_buckets(row_sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Return the leaf buckets: ``depth``, ``prefix`` and whether still ``oversized`` at full depth.

    Each pass aggregates rows by several more hash bits, resolving that many split levels at once.
    The next pass reads only the rows of buckets that are still oversized.
    """

    def is_oversized(size: Column, rows: Column) -> Column:
        return (size > max_bytes) & (rows > 1)

    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    is_parent_split = is_oversized(
        F.sum("bytes").over(sibling_window), F.sum("rows").over(sibling_window)
    )
    leaf_dfs, min_depth = [], 0
    for max_depth in range(_BITS_PER_PASS, HASH_BITS + 1, _BITS_PER_PASS):
        buckets = materialize(
            row_sizes.groupBy(_prefix(max_depth).alias("finest"))
            .agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
            .withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
            .groupBy(
                "depth",
                expr(f"shiftright(finest, {max_depth} - depth)").alias("prefix"),
            )
            .agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
            .withColumn("exists", (col("depth") == 0) | is_parent_split)
            .where(col("exists"))
            .withColumn("oversized", is_oversized(col("bytes"), col("rows")))
            .select("depth", "prefix", "bytes", "oversized")
        )
        leaf_dfs.append(buckets.where(~col("oversized") | (col("depth") == HASH_BITS)))
        pending_buckets = buckets.where(col("oversized") & (col("depth") == max_depth))
        if max_depth == HASH_BITS or pending_buckets.isEmpty():
            break
        row_sizes = materialize(
            row_sizes.join(
                pending_buckets, _prefix(max_depth) == col("prefix"), "left_semi"
            )
        )
        min_depth = max_depth + 1
    return reduce(DataFrame.union, leaf_dfs)


def _join_buckets(rows: DataFrame, buckets: DataFrame, count: int) -> DataFrame:
    """Join each row to its bucket through a directory indexed by the leading hash bits.

    The directory has at most twice as many slots as there are buckets. A shallow bucket fills
    several slots, and the few buckets deeper than the directory share a slot.
    """
    global_depth = count.bit_length()
    free_bits_sql = f"greatest({global_depth} - depth, 0)"
    first_slot = expr(
        f"shiftleft(shiftright(prefix, greatest(depth - {global_depth}, 0)), {free_bits_sql})"
    )
    slots = sequence(
        first_slot, first_slot + expr(f"shiftleft(1L, {free_bits_sql})") - 1
    )
    directory = (
        buckets.select(struct("*").alias("bucket"), explode(slots).alias("slot"))
        .groupBy("slot")
        .agg(collect_list("bucket").alias("buckets"))
    )
    if count <= MAX_BROADCAST_BUCKETS:
        directory = broadcast(directory)
    matching_bucket = expr(
        f"filter(buckets, b -> shiftright(hash, {HASH_BITS} - b.depth) = b.prefix)"
    )
    return rows.join(directory, _prefix(global_depth) == col("slot")).select(
        *rows.columns, inline(matching_bucket)
    )


def _assign_overflow_shards(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Assign rows of unsplittable buckets to overflow shards, separately per input partition."""
    materialized_df = materialize(rows.withColumn("part", spark_partition_id()))
    group_cols = ("shard", "part", "n_bytes")
    row_index = (
        row_number().over(Window.partitionBy(*group_cols).orderBy(to_json("row"))) - 1
    )
    rows_per_shard = greatest(floor(max_bytes / greatest("n_bytes", lit(1))), lit(1))
    return materialized_df.withColumn(
        "shard", concat_ws("-", *group_cols, floor(row_index / rows_per_shard))
    ).drop("part")
