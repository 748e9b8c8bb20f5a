import re

import pytest
from pyspark.sql.functions import col, count, count_if, length, xxhash64

from tests.llm.support import (
    row_multiset,
    create_partitioned_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm import decontamination
from tickloom.llm.decontamination import (
    detect_contamination,
    decontaminate,
    mark_candidates,
)

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
QUESTION = "one two three four five six seven eight nine ten eleven"
BENCHMARK = [
    (1, QUESTION),
    (10, QUESTION.removeprefix("one ")),
    (2, "Été chaud?"),
    (3, None),
    (4, "?!"),
    (None, "nameless item"),
    (5, generate_text(909, 40)),
    (5, " ".join(generate_text(904, 30_000).split()[-12:])),
]
DOCS = [
    (1, f"Intro: {QUESTION.upper().replace(' ', ', ')}! Outro.", "web"),
    (2, "one two three four five six seven eight nine", "web"),
    (3, f"Été CHAUD {QUESTION} and Été chaud", "web"),
    (4, "été chaud", "web"),
    (5, "a nameless_item", "web"),
    *edge_case_documents(),
]


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK:
        item_words = split_words(item_text)
        n = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        tuple(sorted(item_ids - {None})),
        tuple(sorted(matched_positions)),
    )


def assert_equals_brute_force(spark, **options):
    docs = with_conflicting_columns(create_partitioned_df(spark, DOCS))
    result_df = detect_contamination(
        docs,
        with_conflicting_columns(
            create_partitioned_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
        ),
        **options,
    )
    rows = [
        (
            *row[:3],
            tuple(row.item_ids),
            tuple(i for span in row.spans for i in range(*span)),
        )
        for row in result_df.collect()
    ]
    assert row_multiset(rows) == row_multiset(
        [brute_force_contamination(doc_id, text) for doc_id, text, _ in DOCS]
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2000, 1 << 20])
def test_detection_matches_brute_force(spark, configure, max_broadcast_bytes):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_equals_brute_force(spark, max_broadcast_bytes=max_broadcast_bytes)


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    probes = spark.range(200_000).select("id", xxhash64("id").alias("hash"))
    marked_df = mark_candidates(probes, probes.where("id < 5000"), max_bytes=64 << 10)
    counts = (
        marked_df.where("is_candidate")
        .agg(count_if(col("id") < 5000), count("*"))
        .first()
    )
    assert counts[0] == 5000 and counts[1] - 5000 < 0.02 * 195_000


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "_window_hash", lambda: length("window").alias("hash")
    )
    assert_equals_brute_force(spark)


def test_drops_contaminated_documents_and_preserves_clean_rows(spark):
    docs = with_conflicting_columns(create_partitioned_df(spark, DOCS))
    clean_rows = [row for row in DOCS if not brute_force_contamination(*row[:2])[2]]
    result_df = decontaminate(
        docs, create_partitioned_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    assert result_df.columns == docs.columns
    assert row_multiset(result_df) == row_multiset(
        with_conflicting_columns(create_partitioned_df(spark, clean_rows))
    )


def test_removes_contaminated_spans_from_original_text(spark):
    docs = create_partitioned_df(
        spark, [*DOCS[:5], (6, None, None), (7, "-- Été chaud.", None)]
    )
    result_df = decontaminate(
        docs, create_partitioned_df(spark, BENCHMARK, BENCHMARK_SCHEMA), remove="spans"
    )
    assert {row.doc_id: row.text for row in result_df.collect()} == {
        1: "Intro: Outro.",
        2: DOCS[1][1],
        3: "and ",
        4: "été chaud",
        5: "a ",
        6: None,
        7: "-- ",
    }


def test_handles_empty_inputs(spark):
    assert (
        detect_contamination(
            create_partitioned_df(spark, []),
            create_partitioned_df(spark, BENCHMARK, BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
    assert row_multiset(
        decontaminate(
            create_partitioned_df(spark, DOCS),
            create_partitioned_df(spark, [], BENCHMARK_SCHEMA),
        )
    ) == row_multiset(DOCS)
