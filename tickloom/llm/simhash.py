"""Detect near-duplicate documents with SimHash, matched through deletion-variant signatures.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, some segment
differs by at most one bit. Each distinct segment value is indexed under its single-bit wildcard
variants, so an equi-join finds the values that are one bit apart. A variant matches at most two
values, so the join has no hot keys. The fingerprints of one value, or of two such neighbours, form
a *cell*: a candidate group in which exact distances are verified. A cell too large for one task is
split recursively on its remaining bits, so no match is lost.

Text is tokenized on ASCII whitespace, with A to Z lowercased. A text with fewer words than the
shingle size forms one shingle. Null or blank text has fingerprint zero and is matched like any
other. Every row is grouped by its own text, whether its id is null, duplicated or unique.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tickloom.llm.linking import UnionFind, with_component_ids, with_roots
from tickloom.llm.rows import digest, replicate_rows
from tickloom.operators.skew import join_lookup
from tickloom.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_CELL = 4096
HASH_SEED = 42

_SHINGLES_PER_BATCH = 65_535


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def simhash_groups(
    docs: DataFrame,
    *,
    shingle: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_cell: int = MAX_CELL,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (its component's lowest id)."""
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    groups = with_component_ids(
        _group_by_fingerprint(texts, shingle, max_distance, max_cell)
    )
    return groups.select("id", "node", "component_id").toDF(
        id_col, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_cell: int = MAX_CELL,
) -> DataFrame:
    """Keep exactly one full row per group: lowest id, nulls last, with ties broken by content."""
    texts = docs.select(
        col(id_col).alias("id"), digest("*"), col(text_col).alias("text")
    )
    first_digest = F.min(struct(col("id").isNull(), "id", "digest"))["digest"].alias(
        "digest"
    )
    representatives = (
        _group_by_fingerprint(texts, shingle, max_distance, max_cell)
        .groupBy("root")
        .agg(first_digest)
    )
    return replicate_rows(docs, representatives.withColumn("copies", lit(1)))


def hamming_links(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, max_cell: int = MAX_CELL
) -> DataFrame:
    """Return edges between the values of a single 64-bit column.

    They form the same connected components as all pairs within Hamming distance ``max_distance``.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("The distance must be from 0 to 15 bits")
    num_segments, width = max_distance // 2 + 1, 64
    members = (
        fingerprints.toDF("node")
        .distinct()
        .selectExpr("node", "0L AS cell", "node AS rest")
    )
    cells = []
    while True:
        members = materialize(_split_cells(members, width, num_segments))
        width -= width // num_segments
        is_leaf = (col("size") <= max_cell) | lit(width < num_segments)
        cells.append(
            members.where(is_leaf)
            .groupBy("cell")
            .agg(collect_list("node").alias("nodes"))
        )
        members = members.where(~is_leaf)
        if members.isEmpty():
            break
    candidates = reduce(DataFrame.union, cells).select("nodes")
    return candidates.mapInArrow(
        partial(_verify_candidates, max_distance), "node BIGINT, root BIGINT"
    )


def _group_by_fingerprint(
    texts: DataFrame, shingle: int, max_distance: int, max_cell: int
) -> DataFrame:
    if shingle < 1:
        raise ValueError("A shingle needs at least one word")

    @arrow_udf("long")
    def fingerprint_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py() or b"", shingle) for text in batch], pa.int64()
        )

    node = fingerprint_udf(col("text").cast("binary"))
    members = materialize(texts.withColumn("node", node).drop("text"))
    return with_roots(
        members, hamming_links(members.select("node"), max_distance, max_cell)
    )


def _split_cells(members: DataFrame, width: int, num_segments: int) -> DataFrame:
    """Split each member's ``rest`` bits into segments and assign it to the resulting subcells."""
    bounds = [width * i // num_segments for i in range(num_segments + 1)]
    segments = members.select(
        "node", inline(array(*(_segment(*b) for b in pairwise(bounds))))
    )
    value_counts = segments.groupBy("value", "scope").agg(count("*").alias("size"))

    bit_mask = expr("shiftleft(1L, wildcard)")
    wildcards = explode(lit(list(range(bounds[-1] - bounds[-2]))))
    variants = value_counts.withColumn("wildcard", wildcards)
    is_bit_set = col("value").bitwiseAND(bit_mask) != 0
    zero_variants = variants.where(~is_bit_set)
    one_variants = variants.where(is_bit_set).withColumn(
        "value", col("value").bitwiseXOR(bit_mask)
    )
    # Force a sort-merge join: Spark underestimates the exploded variants and would broadcast them.
    one_variants = one_variants.withColumnRenamed("size", "other").hint("merge")
    join_keys = ["value", "wildcard", "scope"]
    neighbour_cells = zero_variants.join(one_variants, join_keys).select(
        explode(array("value", col("value").bitwiseOR(bit_mask))).alias("member"),
        "scope",
        (col("size") + col("other")).alias("size"),
        xxhash64(*join_keys).alias("cell"),
    )
    exact_cells = value_counts.where(col("size") > 1).withColumn(
        "cell", xxhash64("value", "scope")
    )
    return join_lookup(
        segments,
        exact_cells.union(neighbour_cells),
        ["value", "scope"],
        spread_by=["node"],
    )


def _segment(start: int, end: int) -> Column:
    """Extract bits [start, end) of ``rest`` as ``value``; the others become the new ``rest``."""

    def extract_bits(low: int, high: int) -> Column:
        shifted = shiftrightunsigned(shiftleft("rest", 64 - high), 64 - high + low)
        return shifted if low < high else lit(0).cast("long")

    return struct(
        xxhash64("cell", lit(start)).alias("scope"),
        extract_bits(start, end).alias("value"),
        shiftleft(extract_bits(end, 64), start)
        .bitwiseOR(extract_bits(0, start))
        .alias("rest"),
    )


def _verify_candidates(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each cell and emit a spanning forest of the matches."""
    for batch in batches:
        members = batch["nodes"].flatten().to_numpy()
        cell_sizes = batch["nodes"].value_lengths().to_numpy()
        cell_end = np.repeat(np.cumsum(cell_sizes), cell_sizes)
        nodes, node_indices = np.unique(members, return_inverse=True)
        forest = UnionFind(len(nodes))
        left = np.arange(len(members))
        for offset in range(1, cell_sizes.max(initial=0)):
            left = left[left + offset < cell_end[left]]
            diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
            matches = left[np.bitwise_count(diff_bits) <= max_distance]
            forest.unite(node_indices[matches], node_indices[matches + offset])
        roots = nodes[forest.roots(np.arange(len(nodes)))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
