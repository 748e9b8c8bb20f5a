import math
import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    row_multiset,
    create_partitioned_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm import excerpts, suffix_sort
from tickloom.llm.excerpts import Excerpts, Texts
from tickloom.llm.suffix_dedup import deduplicate_substrings
from tickloom.llm.suffix_sort import sort_suffixes


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    docs = [
        (i, math.inf if i is None else i, (text or "").encode()) for i, text, _ in rows
    ]
    min_rank = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - window + 1):
            min_rank.setdefault(data[start : start + window], rank)
    results = []
    for doc_id, rank, data in docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if min_rank[data[start : start + window]] < rank:
                duplicate_mask[start : start + window] = b"x" * window
        spans = tuple(run.span() for run in re.finditer(b"x+", duplicate_mask))
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, x in zip(data, duplicate_mask) if not x),
            )
        )
    return results


def assert_equals_brute_force(spark, rows, window, **options):
    result_df = deduplicate_substrings(
        with_conflicting_columns(create_partitioned_df(spark, rows)),
        window=window,
        **options,
    )
    actual = [
        (i, n, tuple(map(tuple, spans)), bytes(deduped))
        for i, n, spans, deduped in result_df.collect()
    ]
    assert row_multiset(actual) == row_multiset(brute_force_dedup(rows, window))


@pytest.mark.parametrize("options", [{}, {"pack_bytes": 3000, "crowded_anchor": 8}])
def test_dedup_matches_brute_force_on_duplicates_and_edge_cases(spark, options):
    passage = generate_text(0, 60)
    original = generate_text(1, 300)
    texts = [
        *(
            f"{generate_text(i, i % 7)} {passage} {generate_text(-i, 20)}"
            for i in range(10, 50)
        ),
        *(original[:i] + "#" + original[i + 1 :] for i in range(0, 1000, 77)),
        *[original, original[:49], original[5:55], "a" * 400, "a" * 60, "ab " * 90] * 3,
        generate_text(904, 30_000)[-300:],
    ]
    random.Random(0).shuffle(texts)
    rows = [(20 * index - 100, text, None) for index, text in enumerate(texts)]
    assert_equals_brute_force(spark, [*rows, *edge_case_documents()], 50, **options)


@pytest.mark.parametrize("window", [1, 9, 21])
def test_dedup_matches_brute_force_on_binary_alphabet(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("\x00a", (1, 4), k=rng.randrange(200))) for _ in range(80)
    ]
    rows = [(rng.randrange(60), text, None) for text in texts]
    assert_equals_brute_force(spark, rows, window, pack_bytes=900, crowded_anchor=40)


def test_partition_count_above_session_default_preserves_result(spark, configure):
    configure("spark.tickloom.taskBytes", 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [
        (doc_id, f"{generate_text(doc_id, 30)} {generate_text(doc_id % 5, 30)}", None)
        for doc_id in range(40)
    ]
    assert_equals_brute_force(spark, rows, 50, pack_bytes=500)
    assert (
        deduplicate_substrings(
            create_partitioned_df(spark, rows), pack_bytes=500
        ).rdd.getNumPartitions()
        > 8
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", None), (3, "short", None)]]
)
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_equals_brute_force(spark, rows, 50)


@pytest.mark.parametrize("bases", [suffix_sort.BASES, (1, suffix_sort.BASES[0])])
def test_suffix_array_is_correct_despite_hash_collisions(monkeypatch, bases):
    # With base 1 the hash is the sum of the bytes, so collisions are frequent.
    monkeypatch.setattr(suffix_sort, "BASES", bases)
    rng = np.random.default_rng(0)
    text = rng.choice(np.array([0, 97, 255], np.uint8), 3000)
    starts = np.arange(2994)
    groups = rng.geometric(0.4, len(starts))
    keys = [
        (group, text[start : start + 7].tobytes())
        for group, start in zip(groups, starts)
    ]
    order, tie_offsets = sort_suffixes(text, starts, groups, 7)
    assert sorted(order) == list(starts) and [keys[i] for i in order] == sorted(keys)
    assert [keys[i] for i in order[tie_offsets[:-1]]] == sorted(set(keys))


def test_suffix_sort_raises_when_all_hash_bases_collide(monkeypatch):
    monkeypatch.setattr(suffix_sort, "BASES", (1,))
    with pytest.raises(ArithmeticError):
        sort_suffixes(
            np.frombuffer(b"baaabb", np.uint8), np.array([0, 3]), np.zeros(2), 3
        )


def test_distinct_excerpts_with_colliding_hashes_are_not_merged(monkeypatch):
    monkeypatch.setattr(excerpts, "_MIXER", np.uint64(0))
    ids = np.arange(3)
    texts = Texts(ids, np.full(3, 4), np.frombuffer(b"abcdabcxabcd", np.uint8))
    distinct, _ = texts.collapse(Excerpts(4 * ids, np.full(3, 2), ids, ids), 3)
    assert distinct.starts.tolist() == [0, 4]
