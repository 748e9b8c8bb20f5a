import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    row_multiset,
    create_partitioned_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm import encoding
from tickloom.llm.corpus import tokenizer_file
from tickloom.llm.encoding import Encoder, is_wordwise
from tickloom.llm.token_store import TokenStore, write_tokens
from tickloom.llm.wavelet import WaveletMatrix, build_bit_planes

WORDS = tokenizer_file("word_bpe_49k.json")
BYTES = tokenizer_file("byte_bpe_50k.json")


def reference_token_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "length, top", [(0, 1), (1, 1), (512, 5), (1500, 70_000), (70_000, 256)]
)
def test_wavelet_matrix_queries_match_numpy(length, top):
    values = np.random.default_rng(length).integers(top, size=length, dtype=np.uint32)
    matrix = WaveletMatrix(build_bit_planes(values), length)
    positions = np.arange(0, length, 7)
    assert np.array_equal(matrix.decode(), values)
    assert np.array_equal(matrix.access(positions), values[positions])
    for value in [*values[:3].tolist(), 0, top, 4 * top, -1]:
        occurrences = np.flatnonzero(values == value)
        assert matrix.count(np.array([value])) == [len(occurrences)]
        assert np.array_equal(
            matrix.select(value, np.arange(len(occurrences))), occurrences
        )
        ranks = matrix.rank(np.full(len(positions), value), positions)
        assert np.array_equal(ranks, np.searchsorted(occurrences, positions))


@pytest.mark.parametrize("path, wordwise", [(WORDS, True), (BYTES, False)])
def test_encoder_matches_reference_tokenizer_on_adversarial_texts(
    monkeypatch, path, wordwise
):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_BYTES", 20_000)
    # Generate random mixes of whitespace, combining marks, case variants and special tokens.
    whitespace = map(
        chr, (0x20, 0x20, 9, 10, 11, 12, 13, 0, 0x1C, 0x1F, 0x85, 0xA0, 0x2003)
    )
    fragments = [
        *whitespace,
        chr(0x301),
        chr(0x323),
        *"aeΣİßſ7.'😀가",
        "'s",
        "'LL",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    assert is_wordwise(json.loads(tokenizer_json)) == wordwise
    encoder = Encoder(tokenizer_json)
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)
        ]
        latin_chars = [*map(chr, range(0x21, 0x250)), *"abc.!' " * 30]
        texts += ["".join(rng.choices(latin_chars, k=40)) for _ in range(300)]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(path, texts)


def test_store_round_trips_edge_cases_in_order_and_supports_lookups(spark, tmp_path):
    rows = [
        *((-7 * i, generate_text(i, 3 * i), "web") for i in range(40)),
        *edge_case_documents(),
    ]
    docs_df = with_conflicting_columns(create_partitioned_df(spark, rows))
    write_tokens(docs_df, str(tmp_path), WORDS, end_id=1, shard_tokens=1000)
    assert len(list(tmp_path.glob("shards/*.zstd.parquet"))) > 5
    store = TokenStore(spark, str(tmp_path))

    stored_docs = sorted(store.documents().collect(), key=lambda row: row.start)
    actual = [
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in stored_docs
    ]
    expected = reference_token_ids(WORDS, [text for _, text, _ in rows])
    assert row_multiset(actual) == row_multiset(
        [(row[0], *ids, 1) for row, ids in zip(rows, expected)]
    )
    ids = [row.doc_id for row in stored_docs]
    assert ids == sorted(ids[:-2]) + [None, None]
    sequence = [
        (doc_id, *token)
        for doc_id, *doc_tokens in actual
        for token in enumerate(doc_tokens)
    ]
    starts = [
        position for position, (_, offset, _) in enumerate(sequence) if offset == 0
    ]
    assert [(row.start, row.start + row.n_tokens) for row in stored_docs] == list(
        zip(starts, [*starts[1:], len(sequence)])
    )

    positions = [0, 1000, len(sequence) - 1]
    token = sequence[50][2]
    tokens_df = store.tokens_at([-1, *positions, len(sequence)])
    assert row_multiset(tokens_df) == row_multiset(
        [(position, sequence[position][2]) for position in positions]
    )
    occurrences = [
        (index, *entry[:2]) for index, entry in enumerate(sequence) if entry[2] == token
    ]
    assert row_multiset(store.occurrences(token)) == row_multiset(occurrences)
    assert dict(store.counts([token, 99_999]).collect()) == {
        token: len(occurrences),
        99_999: 0,
    }


def test_empty_input_creates_empty_store(spark, tmp_path):
    assert (
        write_tokens(create_partitioned_df(spark, []), str(tmp_path), WORDS, 1)
        .documents()
        .collect()
        == []
    )
