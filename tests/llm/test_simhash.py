import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    row_multiset,
    connected_components,
    create_partitioned_df,
    min_ids_by_group,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    hamming_links,
    simhash_groups,
)

ORIGINAL = generate_text(1, 1500)
DOCS = [
    *((10 + i, f"{ORIGINAL} {generate_text(i, 2 * i)}", "web") for i in range(12)),
    *((40 - i, "Two\tWORDS" + " " * i, "web") for i in range(3)),
    (None, "two words", None),
    *((50 + i, generate_text(50 + i, 60), "web") for i in range(10)),
    *edge_case_documents(),
]


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints: list[int], max_distance: int = 3) -> list[int]:
    return connected_components(
        len(fingerprints),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )


@pytest.mark.parametrize(
    "text", ["a", "A b", "a b c d", "É b\x1cc\x0bd", "a b " * 40_000]
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_groups_match_brute_force(spark):
    ids = [row[0] for row in DOCS]
    fingerprints = [reference_fingerprint(row[1]) for row in DOCS]
    min_ids = min_ids_by_group(ids, reference_groups(fingerprints))
    assert (
        len({value for value, min_id in zip(fingerprints, min_ids) if min_id == 10}) > 2
    )
    rows = simhash_groups(
        with_conflicting_columns(create_partitioned_df(spark, DOCS))
    ).collect()
    unsigned_rows = [(doc_id, value % 2**64, min_id) for doc_id, value, min_id in rows]
    assert row_multiset(unsigned_rows) == row_multiset(
        list(zip(ids, fingerprints, min_ids))
    )


@pytest.mark.parametrize("distance, max_cell", [(1, 4096), (3, 4096), (3, 12), (4, 60)])
def test_hamming_link_components_match_brute_force(spark, distance, max_cell):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    cluster = [fingerprints[0] ^ rng.getrandbits(18) << 40 for _ in range(200)]
    fingerprints = sorted({*fingerprints, *cluster})
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_partitioned_df(
        spark, [(value,) for value in signed], "value BIGINT"
    )
    edges = set(
        map(frozenset, hamming_links(fingerprints_df, distance, max_cell).collect())
    )
    components = connected_components(
        len(signed), lambda a, b: frozenset((signed[a], signed[b])) in edges
    )
    assert components == reference_groups(fingerprints, distance)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_conflicting_columns(create_partitioned_df(spark, DOCS))
    groups = reference_groups([reference_fingerprint(row[1]) for row in DOCS])
    min_ids = min_ids_by_group([row[0] for row in DOCS], groups)
    expected = list({row for row, min_id in zip(DOCS, min_ids) if row[0] == min_id})
    result_df = drop_near_duplicates(docs)
    assert result_df.columns == docs.columns
    assert row_multiset(result_df) == row_multiset(
        with_conflicting_columns(create_partitioned_df(spark, expected))
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_partitioned_df(spark, [])).collect() == []
