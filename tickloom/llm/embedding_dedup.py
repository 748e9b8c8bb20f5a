"""Find near-duplicate embeddings with an exact metric range join.

For unit vectors, a cosine similarity of at least t means a distance of at most r = sqrt(2 - 2t).
Each vector is assigned to the Voronoi cell of its nearest pivot. The segment between vectors in
different cells crosses the hyperplane bisecting their pivots, so by the triangle inequality a
matching pair's distances to it sum to at most r, and one of them is at most r / 2. A vector is
therefore replicated only to cells whose boundary is within r / 2, and each cell joins its assigned
vectors (residents) only with the replicated ones (probes).

Vectors within half the threshold angle of a pivot form a separate cell, the pivot's *core*. By the
same inequality they all match each other, so they are counted without being compared, and only
vectors within 1.5 times that angle probe the core. Each pivot is moved to the centroid of its
near-duplicates, so that a large, dense cluster falls into a single core.

Exact duplicates are collapsed to one row with a count before the join. Skewed cells are split into
tiles of bounded size. A tile emits a link count and one union-find edge per vector, never its pairs.

Vectors that are null, empty or zero, or have a null or non-finite component, never match, and
neither do vectors of different dimensions. Each row is treated as a separate vector, whether its id
is null, duplicated or unique, so duplicate rows match each other.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickloom.llm.arrays import list_array, lengths_to_offsets
from tickloom.llm.linking import UnionFind, with_component_ids, with_roots
from tickloom.llm.rows import hash_sample
from tickloom.operators.skew import join_lookup
from tickloom.session import materialize

MIN_COSINE = 0.95
CELL_ROWS = 2048
MAX_PIVOTS = 4096

_RESIDENT_CELLS_PER_TILE = 2
_PROBE_CELLS_PER_TILE = 8
_SAMPLES_PER_PIVOT = 16
_ROWS_PER_BATCH = 256
_ROUNDING_TOLERANCE = 1e-7


def embedding_groups(
    vectors: DataFrame,
    *,
    min_cosine: float = MIN_COSINE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cell_rows: int = CELL_ROWS,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` flag for each input row.

    ``component_id`` is the minimum id in the connected component, and rows with that id are kept.
    One pivot is chosen per ``cell_rows`` distinct vectors, from a sample of at most
    ``max_pivots``; both parameters affect only how the work is partitioned.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    rows = vectors.select(col(id_col).alias("id"), col(vector_col).alias("vector"))
    valid = rows.where(_is_finite_nonzero("vector"))
    distinct = valid.groupBy("vector").agg(count("*").alias("copies"))
    points = materialize(distinct.withColumn("node", monotonically_increasing_id()))
    matches = materialize(_range_join(points, min_cosine, cell_rows, max_pivots))

    link_counts = points.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    nodes = link_counts.selectExpr(
        "vector", "node", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    members = materialize(
        join_lookup(valid, nodes, ["vector"], spread_by=["id"]).drop("vector")
    )
    components = with_component_ids(with_roots(members, matches.select("node", "root")))
    invalid = rows.where(~_is_finite_nonzero("vector")).select("id", lit(0), "id")
    groups = components.select("id", "n_links", "component_id").union(invalid)
    is_representative = col("id").eqNullSafe(col("component_id"))
    return groups.withColumn("kept", is_representative).withColumnRenamed("id", id_col)


def _is_finite_nonzero(vector_col: str) -> Column:
    is_finite = forall(vector_col, lambda x: F.abs(x) < math.inf)
    return coalesce(is_finite & exists(vector_col, lambda x: x != 0), lit(False))


def _range_join(
    points: DataFrame, min_cosine: float, cell_rows: int, max_pivots: int
) -> DataFrame:
    """Return the ``links`` count and local ``root`` of each ``node`` within each tile or core."""
    num_pivots = math.ceil(points.count() / cell_rows)
    sample = hash_sample(
        points.select("vector"), min(num_pivots * _SAMPLES_PER_PIVOT, max_pivots)
    )
    pivots = _choose_pivots(sample.toArrow()["vector"], max(num_pivots, 1), min_cosine)
    placed = materialize(_assign_cells(points, pivots, math.acos(min_cosine)))
    num_cells = 2 * len(pivots)

    def join_tile(tile: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _join_tile(tile.take(indices), unit_vecs, num_cells, min_cosine)
            for indices, unit_vecs in _unit_vectors(tile["vector"])
        )

    tiles = _tiles(placed, cell_rows).groupBy("cell", "row", "column")
    tile_links = tiles.applyInArrow(join_tile, "node BIGINT, links BIGINT, root BIGINT")
    return tile_links.union(_core_links(placed.where(col("home") >= len(pivots))))


def _core_links(members: DataFrame) -> DataFrame:
    """Link each vector to the rest of its core. The broadcast has at most one row per pivot."""
    cores = members.groupBy("home").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return members.join(broadcast(cores), "home").selectExpr(
        "node", "total - copies", "root"
    )


def _unit_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalised vectors for each distinct vector dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            pc.list_flatten(vectors.take(indices))
            .to_numpy()
            .astype(float)
            .reshape(-1, dim)
        )
        # Scaling by a power of two is exact and prevents overflow and underflow when squaring.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _choose_pivots(
    sample: pa.ChunkedArray, num_pivots: int, min_cosine: float
) -> np.ndarray:
    """Choose near-duplicate cluster centroids as pivots, in the sample's most common dimension."""
    unit_vecs = max(
        (vecs for _, vecs in _unit_vectors(sample)), key=len, default=np.ones((1, 1))
    )
    sums = (
        unit_vecs[:num_pivots] @ unit_vecs.T >= max(min_cosine, 0) - _ROUNDING_TOLERANCE
    ) @ unit_vecs
    centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids[~np.tril(centroids @ centroids.T >= min_cosine, -1).any(axis=1)]


def _assign_cells(points: DataFrame, pivots: np.ndarray, angle: float) -> DataFrame:
    """Add each vector's ``home`` cell and all ``cells`` that it probes."""
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(pivots)

    def assign_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(4 * _ROWS_PER_BATCH):
                for indices, unit_vecs in _unit_vectors(chunk["vector"]):
                    home, probe_mask = _find_probe_cells(
                        unit_vecs, broadcast_pivots.value, angle
                    )
                    cell_ids = np.nonzero(probe_mask)[1].astype(np.int32)
                    cells = list_array(
                        cell_ids, lengths_to_offsets(probe_mask.sum(axis=1))
                    )
                    assigned = chunk.take(indices).append_column(
                        "home", pa.array(home, pa.int32())
                    )
                    yield assigned.append_column("cells", cells)

    cell_fields = StructType.fromDDL("home INT, cells ARRAY<INT>")
    return points.mapInArrow(
        assign_partition, StructType([*points.schema, *cell_fields])
    )


def _find_probe_cells(
    unit_vecs: np.ndarray, pivots: np.ndarray, angle: float
) -> tuple[np.ndarray, ...]:
    """Return each vector's home cell and a mask of the cells it probes. Cores are numbered last."""
    common_dim = min(unit_vecs.shape[1], pivots.shape[1])
    cosines = unit_vecs[:, :common_dim] @ pivots[:, :common_dim].T
    nearest = cosines.argmax(axis=1)
    max_cosine = cosines.max(axis=1, keepdims=True)
    # The distance to the hyperplane bisecting pivots p and q is x . (p - q) / |p - q|.
    pivot_dists = np.sqrt(np.maximum(2 - 2 * pivots[nearest] @ pivots.T, 0))
    near_boundary = (
        max_cosine - cosines <= math.sin(angle / 2) * pivot_dists + _ROUNDING_TOLERANCE
    )

    dims_match = unit_vecs.shape[1] == pivots.shape[1]
    in_core = dims_match & (
        max_cosine[:, 0] >= math.cos(angle / 2) + _ROUNDING_TOLERANCE
    )
    near_core = dims_match & (
        cosines >= math.cos(min(1.5 * angle, math.pi)) - _ROUNDING_TOLERANCE
    )
    # Any outside vector that matches a core probes it, so core vectors only probe other cores.
    near_boundary[in_core] = False
    near_core[in_core, nearest[in_core]] = False
    return nearest + len(pivots) * in_core, np.hstack([near_boundary, near_core])


def _tiles(placed: DataFrame, cell_rows: int) -> DataFrame:
    """Split each cell into a grid of tiles, hashing residents to rows and probes to columns."""
    residents = placed.withColumns({"cell": col("home"), "resides": lit(True)})
    probes = placed.withColumn("cell", explode("cells"))
    assignments = residents.unionByName(
        probes.withColumns({"cells": array(), "resides": lit(False)})
    )
    is_resident = col("resides")
    grid_sizes = assignments.groupBy("cell").agg(
        ceil(count_if(is_resident) / (cell_rows * _RESIDENT_CELLS_PER_TILE)).alias(
            "rows"
        ),
        ceil(count_if(~is_resident) / (cell_rows * _PROBE_CELLS_PER_TILE)).alias(
            "columns"
        ),
    )

    def explode_buckets(count_col: str, is_hashed: Column) -> Column:
        bucket = array(pmod(xxhash64("node"), count_col))
        return explode(
            when(is_hashed, bucket).otherwise(sequence(lit(0), col(count_col) - 1))
        )

    return (
        assignments.join(
            broadcast(grid_sizes.where(least("rows", "columns") > 0)), "cell"
        )
        .withColumn("row", explode_buckets("rows", is_resident))
        .withColumn("column", explode_buckets("columns", ~is_resident))
        .drop("rows", "columns")
    )


def _join_tile(
    tile: pa.Table, unit_vecs: np.ndarray, cells: int, min_cosine: float
) -> pa.Table:
    nodes, node_idx = np.unique(tile["node"].to_numpy(), return_inverse=True)
    copies, home, is_resident = (
        tile[name].to_numpy() for name in ("copies", "home", "resides")
    )
    residents = np.flatnonzero(is_resident)
    probes = np.flatnonzero(~is_resident)
    probe_cells = tile["cells"].take(residents).combine_chunks()
    probe_mask = np.zeros((len(residents), cells), bool)
    probe_mask[
        probe_cells.value_parent_indices().to_numpy(), probe_cells.flatten().to_numpy()
    ] = True

    link_counts = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(len(nodes))
    targets = unit_vecs[residents].T
    for start in range(0, len(probes), _ROWS_PER_BATCH):
        batch = probes[start : start + _ROWS_PER_BATCH]
        probe_idx, resident_idx = np.divmod(
            np.flatnonzero(unit_vecs[batch] @ targets >= min_cosine), len(residents)
        )
        left = batch[probe_idx]
        right = residents[resident_idx]
        # Two vectors that probe each other's home cell are compared twice. Count the pair only
        # when the probe has the lower node id.
        should_count = ~probe_mask[resident_idx, home[left]] | (
            node_idx[left] < node_idx[right]
        )
        left = left[should_count]
        right = right[should_count]
        np.add.at(link_counts, node_idx[left], copies[right])
        np.add.at(link_counts, node_idx[right], copies[left])
        union_find.unite(node_idx[left], node_idx[right])
    linked_idx = np.flatnonzero(link_counts)
    roots = nodes[union_find.roots(linked_idx)]
    return pa.table(
        {"node": nodes[linked_idx], "links": link_counts[linked_idx], "root": roots}
    )
