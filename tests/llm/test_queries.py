"""Test the built-in jobs on the sample tables against SQL and Python reference implementations."""

import hashlib
import html
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.llm.support import row_multiset, min_ids_by_group
from tests.llm.test_simhash import reference_fingerprint, reference_groups
from tests.llm.test_suffix_dedup import brute_force_dedup
from tests.llm.test_token_store import BYTES, WORDS, reference_token_ids
from tickloom.llm import queries
from tickloom.llm.__main__ import main
from tickloom.llm.sql import get_job_sql


@pytest.fixture(scope="module")
def table(sample_dir):
    """Return a function that reads a sample table into a dict of column lists, sorted by id."""

    def read_table(name: str) -> dict[str, list]:
        arrow_table = pq.read_table(f"{sample_dir}/{name}.parquet")
        return arrow_table.sort_by(arrow_table.column_names[0]).to_pydict()

    return read_table


@pytest.mark.parametrize("name", ["benchmark_decontamination", "embedding_near_dedup"])
def test_job_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{sample_dir}/{view}.parquet'"
            )
        expected = connection.sql(get_job_sql(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


def test_html_extraction_returns_article_text(spark, sample_dir, table):
    expected = []
    for page_id, url, page in zip(*table("pages").values()):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert row_multiset(queries.html_extraction(spark, sample_dir)) == row_multiset(
        expected
    )


def test_quality_classifier_predicts_held_out_labels(spark, sample_dir, table):
    labels = dict(zip(table("labels")["doc_id"], table("labels")["quality"]))
    rows = queries.quality_classifier(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == table("documents")["doc_id"]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.9 * len(predictions)


def test_simhash_fingerprints_and_groups_match_brute_force(spark, sample_dir, table):
    docs = table("documents")
    ids = docs["doc_id"]
    fingerprints = [reference_fingerprint(text) for text in docs["text"]]
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        min_ids_by_group(ids, reference_groups(fingerprints)),
    )
    assert row_multiset(queries.simhash_near_dedup(spark, sample_dir)) == row_multiset(
        expected
    )


def test_suffix_array_dedup_matches_brute_force(spark, sample_dir, table):
    docs = table("documents")
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_dedup(
            zip(*list(docs.values())[:3]), 50
        )
    ]
    assert row_multiset(queries.suffix_array_dedup(spark, sample_dir)) == row_multiset(
        expected
    )


def test_source_mixing_upsamples_to_target_word_count(spark, sample_dir, table):
    sizes = [len(text.encode().split()) for text in table("documents")["text"]]
    rows = sorted(queries.source_mixing(spark, sample_dir).collect())
    assert [row["size"] for row in rows] == sizes
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.5 * sum(sizes)
    )
    assert sum(row.taken for row in rows) == pytest.approx(1.5 * sum(sizes), rel=0.01)
    assert all(row.taken <= 2 * row["size"] for row in rows)


def test_section_token_counts_sum_to_reference_count(spark, sample_dir, table):
    counts = [
        len(ids) for ids in reference_token_ids(BYTES, table("documents")["text"])
    ]
    rows = sorted(queries.token_counts(spark, sample_dir).collect())
    assert [row.n_tokens for row in rows] == counts
    assert [
        row.lead_tokens + row.body_tokens + row.last_line_tokens for row in rows
    ] == counts


def test_stored_token_ids_match_reference_tokenizer(spark, sample_dir, table):
    docs, expected, offset = table("documents"), [], 0
    for doc_id, ids in zip(docs["doc_id"], reference_token_ids(WORDS, docs["text"])):
        token_bytes = b"".join(token.to_bytes(4, "little") for token in [*ids, 1])
        expected.append((doc_id, offset, len(ids) + 1, zlib.crc32(token_bytes)))
        offset += len(ids) + 1
    assert row_multiset(queries.token_id_output(spark, sample_dir)) == row_multiset(
        expected
    )


def test_cli_assigns_each_document_to_one_shard(spark, sample_dir, table, tmp_path):
    shards_path = str(tmp_path / "shards")
    listing_path = str(tmp_path / "listing")
    main(
        [
            "document_sharding",
            "--data",
            sample_dir,
            "--output",
            shards_path,
            "--save",
            listing_path,
        ]
    )
    rows = sorted(spark.read.parquet(listing_path).collect())
    assert [row.n_bytes for row in rows] == [
        len(t.encode()) for t in table("documents")["text"]
    ]
