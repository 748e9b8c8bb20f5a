import math

import numpy as np
import pytest

from tests.llm.support import (
    row_multiset,
    connected_components,
    create_partitioned_df,
    min_ids_by_group,
    with_conflicting_columns,
)
from tickloom.llm import embedding_dedup
from tickloom.llm.embedding_dedup import embedding_groups

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_groups(matrix: np.ndarray, min_cosine: float) -> list[tuple]:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    ids = range(len(matrix))
    min_ids = min_ids_by_group(
        ids, connected_components(len(matrix), lambda a, b: adjacency[a, b])
    )
    return [(i, adjacency[i].sum() - 1, min_ids[i], i == min_ids[i]) for i in ids]


@pytest.mark.parametrize("dimensions, min_cosine", [(3, 0.995), (6, 0.95), (48, 0.4)])
def test_groups_match_brute_force_across_cells_and_tiles(spark, dimensions, min_cosine):
    rng = np.random.default_rng(dimensions)
    random_vectors = rng.normal(size=(400, dimensions))
    cluster = random_vectors[0] + 0.05 * rng.normal(size=(200, dimensions))
    matrix = rng.permutation(
        np.vstack(
            [random_vectors, cluster, random_vectors[:30], 7 * random_vectors[:10]]
        )
    )
    vectors = with_conflicting_columns(
        create_partitioned_df(spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    )
    groups = embedding_groups(vectors, min_cosine=min_cosine, cell_rows=16)
    assert row_multiset(groups) == row_multiset(brute_force_groups(matrix, min_cosine))


@pytest.mark.parametrize("min_cosine", [-0.6, 0.95])
def test_groups_match_brute_force_across_core_boundaries(spark, min_cosine):
    angles = np.random.default_rng(1).uniform(0, 2 * math.pi, 300)
    matrix = np.column_stack([np.cos(angles), np.sin(angles)])
    vectors = create_partitioned_df(
        spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA
    )
    groups = embedding_groups(vectors, min_cosine=min_cosine, cell_rows=20)
    assert row_multiset(groups) == row_multiset(brute_force_groups(matrix, min_cosine))


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(2)
    captured_tiles = []
    original_tiles = embedding_dedup._tiles

    def tiles_spy(*args):
        captured_tiles.append(original_tiles(*args))
        return captured_tiles[-1]

    monkeypatch.setattr(embedding_dedup, "_tiles", tiles_spy)
    cluster = np.ones(64) + 0.1 * rng.normal(size=(1000, 64))
    matrix = np.vstack([cluster, cluster[:100], rng.normal(size=(20, 64))])
    groups = embedding_groups(
        create_partitioned_df(spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    )
    assert row_multiset(groups) == row_multiset(brute_force_groups(matrix, 0.95))
    assert captured_tiles[0].select("node").distinct().count() == 20


def test_grouping_is_transitive(spark):
    step = math.acos(0.95)
    angles = [0, step - 1e-9, 2 * step - 2e-9, 3 * step - 1e-9]
    rows = [
        (4 - i, [math.cos(angle), math.sin(angle)]) for i, angle in enumerate(angles)
    ]
    expected = [(4, 1, 2, False), (3, 2, 2, False), (2, 1, 2, True), (1, 0, 1, True)]
    assert row_multiset(
        embedding_groups(create_partitioned_df(spark, rows, VECTOR_SCHEMA), cell_rows=1)
    ) == row_multiset(expected)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
        (22, [1.0, 1.0, 0.0]),
        (23, [1.0, -1.0]),
        (23, [1.0, -1.0]),
        (None, [-1.0, -1.0]),
    ]
    assert row_multiset(
        embedding_groups(create_partitioned_df(spark, rows, VECTOR_SCHEMA), cell_rows=2)
    ) == row_multiset(
        [
            *((i, 0, i, True) for i in range(len(invalid_vectors))),
            (20, 2, 20, True),
            (21, 2, 20, False),
            (None, 2, 20, False),
            (22, 0, 22, True),
            (23, 1, 23, True),
            (23, 1, 23, True),
            (None, 0, None, True),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_groups(create_partitioned_df(spark, [], VECTOR_SCHEMA)).collect()
        == []
    )
