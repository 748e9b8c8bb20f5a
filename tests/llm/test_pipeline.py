from collections import Counter

import pytest

from corpus_pipeline import PIPELINE_STAGES, run
from tests.llm.support import (
    row_multiset,
    create_partitioned_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_quality import LABEL_SCHEMA, document
from tickloom.session import materialize

BENCHMARK_TEXT = generate_text(7000, 30)
DOCS = [
    *map(document, range(200)),
    (300, document(1)[1], "books"),
    (301, generate_text(904, 30_000) + " Fin.", "web"),
    (302, f"{generate_text(302, 50)} {BENCHMARK_TEXT}", "books"),
    *edge_case_documents(),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write labels and a benchmark for ``DOCS``, plus an empty documents table."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": create_partitioned_df(spark, []),
        "labels": create_partitioned_df(
            spark,
            [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(200)],
            LABEL_SCHEMA,
        ),
        "benchmark": create_partitioned_df(
            spark, [(1, BENCHMARK_TEXT)], "item_id BIGINT, text STRING"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_expected_rows(spark, data_dir):
    input_df = docs = with_conflicting_columns(create_partitioned_df(spark, DOCS))
    id_counts_by_stage = [Counter(row.doc_id for row in docs.collect())]
    for _, stage in PIPELINE_STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == input_df.columns and set(row_multiset(docs)) <= set(
            row_multiset(input_df)
        )
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))
    raw, filtered, deduplicated, decontaminated, mixed = id_counts_by_stage
    blank_doc_ids = {900, 901, 902}
    assert set(raw - filtered) - {*blank_doc_ids, 903} == set(range(0, 200, 5))
    assert (
        set(filtered - deduplicated) - blank_doc_ids == {300, 904, 909}
        and deduplicated[909] == 1
    )
    assert deduplicated - decontaminated == {302: 1}
    assert (
        set(decontaminated) - blank_doc_ids == set(mixed)
        and 1.1 < mixed.total() / decontaminated.total() <= 2
    )

    stored_rows = sorted(
        PIPELINE_STAGES[-1][1](spark, docs, data_dir).collect(),
        key=lambda row: row.start,
    )
    assert Counter(row.doc_id for row in stored_rows) == mixed
    assert [row.start + row.n_tokens for row in stored_rows[:-1]] == [
        row.start for row in stored_rows[1:]
    ]


def test_empty_input_returns_no_rows(spark, data_dir):
    result_df = run(spark, data_dir)
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
