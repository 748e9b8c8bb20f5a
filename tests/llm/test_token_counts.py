import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit
from tokenizers import Tokenizer

from tests.llm.support import (
    create_partitioned_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm.corpus import tokenizer_file
from tickloom.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_tokens,
    concat_fields_with_sections,
    make_section,
)

BPE_RANKS_PATH = tokenizer_file("byte_bpe_50k.tiktoken")
SECTIONED_DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, parts ARRAY<STRUCT<name STRING, start INT, end INT>>"
)


def brute_force_token_counts(
    tokenizer: Tokenizer, text: str, sections: list[tuple], rule: str
) -> list[float]:
    """Return total, unattributed and per-section token counts using Hugging Face offsets."""
    section_by_char = [None] * len(text)
    counts = Counter()
    for name, start, end in sections:
        section_by_char[start:end] = [name] * (end - start)
    spans = tokenizer.encode(text, add_special_tokens=False).offsets
    for start, end in spans:
        runs = [
            (name, len(list(run))) for name, run in groupby(section_by_char[start:end])
        ]
        if rule != "proportional":
            assigned_section, _ = (
                runs[0] if rule == "start" else max(runs, key=lambda run: run[1])
            )
            runs = [(assigned_section, end - start)]
        for name, length in runs:
            counts[name] += length / (end - start)
    return [len(spans), counts[None], *(counts[name] for name, _, _ in sections)]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_token_counts_match_brute_force(spark, rule):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rng = random.Random(0)
    tokenizer.encode_special_tokens = True
    docs = [
        *((i, generate_text(i, i), None) for i in range(30)),
        (30, "a<|endoftext|>", None),
    ]
    rows = []
    for doc_id, text, _ in [*docs, *edge_case_documents()]:
        bounds = sorted(rng.randint(0, len(text or "")) for _ in range(5))
        rows.append(
            (
                doc_id,
                text,
                [("a", *bounds[:2]), ("b", *bounds[1:3]), ("c", *bounds[3:])],
            )
        )
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SECTIONED_DOCUMENT_SCHEMA)
    )
    actual = count_tokens(docs_df, "text", "parts", BPE_RANKS_PATH, rule=rule).collect()
    assert sum(row.n_crossing for row in actual) > 30
    for row, (doc_id, text, sections) in zip(actual, rows, strict=True):
        counts = [
            row.n_tokens,
            row.unattributed,
            *(section.tokens for section in row.sections),
        ]
        assert row.doc_id == doc_id
        assert counts == pytest.approx(
            brute_force_token_counts(tokenizer, text or "", sections, rule)
        )


def test_fields_are_tokenized_after_concatenation(spark):
    schema = "doc_id INT, a STRING, b STRING, c STRING"
    docs_df = spark.createDataFrame([(1, "under", None, "stand it")], schema)
    (row,) = count_tokens(
        docs_df, *concat_fields_with_sections(["a", "b", "c"], " "), BPE_RANKS_PATH
    ).collect()
    assert (row.n_tokens, row.n_crossing, row.unattributed) == (4, 1, 1)
    assert [(section.name, section.tokens) for section in row.sections] == [
        ("a", 1),
        ("b", 0),
        ("c", 2),
    ]


def test_invalid_sections_are_clipped_or_dropped(spark):
    sections = [
        ("late", 2, 99),
        None,
        ("open", None, 3),
        ("early", -5, 3),
        ("reversed", 9, 4),
    ]
    docs_df = spark.createDataFrame(
        [(1, "one two", sections), (2, "one two", None)], SECTIONED_DOCUMENT_SCHEMA
    )
    first, second = count_tokens(docs_df, "text", "parts", BPE_RANKS_PATH).collect()
    assert first.sections == [
        (0, 3, "early", 1),
        (3, 7, "late", 1),
        (7, 7, "reversed", 0),
    ]
    assert (second.sections, second.unattributed) == ([], 2)


def test_handles_long_whitespace_run_and_empty_input(spark):
    sections = array(make_section("all", lit(0), F.length("text")))
    docs_df = create_partitioned_df(spark, [(1, " " * 2_000_000 + "x", None)])
    assert (
        count_tokens(docs_df, "text", sections, BPE_RANKS_PATH).first().n_tokens
        == 2_000_000
    )
    assert (
        count_tokens(
            create_partitioned_df(spark, []), "text", sections, BPE_RANKS_PATH
        ).collect()
        == []
    )
