from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    row_multiset,
    create_partitioned_df,
    edge_case_documents,
    with_conflicting_columns,
)
from tickloom.llm.mixing import MixConfig, compute_allocation, mix_corpus

CYCLIC_MIX_CONFIG = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2, fan_in=4)


def documents(counts: dict[str | None, int], size=lambda doc_id: 10) -> list[tuple]:
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, "w " * size(doc_id), source) for doc_id, source in enumerate(sources)
    ]


def assert_within_one_document_of_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        assert {row.source_size for row in source_rows} == {
            sum(row["size"] for row in source_rows)
        }
        sampled_size = sum(row["size"] * row.copies for row in source_rows)
        assert abs(sampled_size - source_rows[0].target) <= max(
            row["size"] for row in source_rows
        )


def test_redistributes_excess_from_capped_sources(spark):
    # Weights cycle in code point order (Z: 5, a: 2, é: 1, 😀: 5, null: 2) and split a 1,500-word budget.
    docs = documents({None: 20, "😀": 5, "é": 40, "a": 25, "Z": 10})
    rows = compute_allocation(
        create_partitioned_df(spark, docs), CYCLIC_MIX_CONFIG
    ).collect()
    targets = {row.source: row.target for row in rows}
    assert targets == pytest.approx(
        {"Z": 200, "a": 500, "é": 300, "😀": 100, None: 400}
    )
    assert_within_one_document_of_targets(rows)
    assert {row.copies for row in rows if row.source != "é"} == {2}


def test_deep_tree_preserves_total_and_inclusion_probabilities(spark):
    docs = documents(
        {"hot": 6000, "unnamed": 10}, size=lambda doc_id: (1, 7, 60)[doc_id % 3]
    )
    rows = compute_allocation(
        create_partitioned_df(spark, docs), MixConfig({"hot": 1}, volume=0.3, fan_in=8)
    ).collect()
    assert_within_one_document_of_targets(rows)
    sampled_counts = Counter((row.source, row["size"]) for row in rows if row.copies)
    assert dict(sampled_counts) == pytest.approx(
        {("hot", size): 600 for size in (1, 7, 60)}, abs=65
    )


def test_sampling_is_deterministic_for_a_given_seed(spark):
    docs = create_partitioned_df(
        spark, documents({"a": 150, "b": 50}, size=lambda doc_id: 1 + doc_id % 11)
    )
    config = MixConfig((1,), volume=0.4)
    baseline = row_multiset(compute_allocation(docs, config))
    assert (
        row_multiset(
            compute_allocation(with_conflicting_columns(docs).repartition(7), config)
        )
        == baseline
    )
    assert (
        row_multiset(compute_allocation(docs, MixConfig((1,), volume=0.4, seed=1)))
        != baseline
    )


def test_mix_matches_allocation_for_edge_case_rows(spark):
    rows = [
        *edge_case_documents(),
        (8, "", "wordless"),
        *[(7, "one row many times", "copies")] * 9000,
    ]
    docs = with_conflicting_columns(create_partitioned_df(spark, rows))
    config = MixConfig(
        {"web": 1, "books": 200, "copies": 300, None: 1}, volume=1.2, max_epochs=2
    )
    allocation = compute_allocation(docs, config).collect()
    assert Counter(row.doc_id for row in allocation) == Counter(row[0] for row in rows)
    assert_within_one_document_of_targets(allocation)
    assert {row.copies for row in allocation if row.doc_id == 7} == {1, 2}
    assert {row.copies for row in allocation if row["size"] == 0} == {0}

    mixed_df = mix_corpus(docs, config)
    expected_counts = Counter(
        row.doc_id for row in allocation for _ in range(row.copies)
    )
    assert mixed_df.columns == docs.columns and set(row_multiset(mixed_df)) <= set(
        row_multiset(docs)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_corpus(create_partitioned_df(spark, []), CYCLIC_MIX_CONFIG).collect() == []
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        MixConfig({"web": -1})
