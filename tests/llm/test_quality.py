import random

import numpy as np
import pytest
from pyspark.sql.functions import struct

from tests.llm.support import (
    row_multiset,
    create_partitioned_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm.quality import filter_quality, score_quality, train_quality
from tickloom.llm.rule_ensemble import fit_rules, evaluate_rule

LABEL_SCHEMA = "doc_id BIGINT, quality INT"

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(words[:1] * len(words)),
]


def document(number: int) -> tuple:
    text = generate_text(number, 30 + number % 100)
    return (
        number,
        TEXT_CORRUPTIONS[number % 3](text.split()) if number % 5 == 0 else text,
        "web",
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    noisy_labels = [(i, int((i % 5 > 0) != (rng.random() < 0.04))) for i in range(700)]
    labels = create_partitioned_df(
        spark,
        [*noisy_labels, *noisy_labels[:9], (None, 0), (1, None), (5000, 0), (909, 1)],
        LABEL_SCHEMA,
    )
    docs = create_partitioned_df(
        spark, [*map(document, range(700)), *edge_case_documents()]
    )
    return train_quality(with_conflicting_columns(docs), labels, max_rows=500)


def test_classifies_unseen_documents_despite_label_noise(spark, model):
    docs = with_conflicting_columns(
        create_partitioned_df(spark, [*map(document, range(1000, 1300))] * 2)
    )
    assert row_multiset(filter_quality(docs, model)) == row_multiset(
        docs.where("doc_id % 5 > 0")
    )
    assert len(model.weights) < 25


def test_scores_edge_case_rows_using_text_only(spark, model):
    rows = edge_case_documents()
    scores = score_quality(
        with_conflicting_columns(create_partitioned_df(spark, rows)), model
    ).collect()
    assert row_multiset([row[:1] for row in scores]) == row_multiset(
        [row[:1] for row in rows]
    )
    assert all(0 < row.score < 1 for row in scores)
    assert dict(scores)[900] == dict(scores)[901] and dict(scores)[904] > 0.3


def test_rules_learn_conjunction_and_match_spark_expression(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(1000) for name in ("a", "b", "noise")}
    labels = (features["a"] > 0.5) & (features["b"] <= 0.4)
    ensemble = fit_rules(features, labels.astype(float))
    log_odds = ensemble.intercept + sum(
        w * evaluate_rule(r, features) for r, w in ensemble.weights.items()
    )
    assert np.mean((log_odds > 0) == labels) > 0.995
    features_df = spark.createDataFrame(
        np.column_stack(list(features.values())).tolist(), list(features)
    )
    scores = [
        row[0]
        for row in features_df.select(ensemble.probability(struct("*"))).collect()
    ]
    assert scores == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_model_without_training_data_keeps_all_rows(spark):
    docs = create_partitioned_df(spark, edge_case_documents())
    empty_model = train_quality(docs, create_partitioned_df(spark, [], LABEL_SCHEMA))
    assert empty_model == train_quality(
        create_partitioned_df(spark, []),
        create_partitioned_df(spark, [(1, 0)], LABEL_SCHEMA),
    )
    assert {row.score for row in score_quality(docs, empty_model).collect()} == {0.5}
    assert row_multiset(filter_quality(docs, empty_model)) == row_multiset(docs)
    assert filter_quality(create_partitioned_df(spark, []), empty_model).collect() == []
