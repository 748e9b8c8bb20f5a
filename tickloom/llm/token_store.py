"""Store a corpus as a single sequence of token ids, sharded into wavelet matrices.

Each shard is a compressed, single-row Parquet file holding its bit planes and the ids and lengths
of its documents. Documents never span shards, so each file supports decoding, counting and locating
tokens on its own. A small manifest records the global start offset of each write partition.

Documents are sorted by ascending id, nulls last, with ties broken by a hash of the text. Rows are
not deduplicated, so a dataset mixture keeps its repeated documents. A null or empty text is encoded
as just the end token. All other columns are dropped.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    exists,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from tickloom.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    run_bounds,
    rebatch_by_size,
)
from tickloom.llm.corpus import sanitize_utf8
from tickloom.llm.encoding import Encoder
from tickloom.llm.rows import partition_offsets, required_task_count
from tickloom.llm.wavelet import WaveletMatrix, build_bit_planes

SHARD_TOKENS = 1 << 23

_MIN_PARTITION_BYTES = 1 << 18
_BYTES_PER_CHUNK = 4 << 20
_TOKENS_PER_CHUNK = 1 << 19


class Shard(NamedTuple):
    """A shard's global start position, tokens, document ids and document offsets."""

    start: int
    tokens: WaveletMatrix
    doc_ids: pa.Array
    offsets: np.ndarray


class TokenStore:
    """Reader for the output of ``write_tokens``. Queries run in parallel across shards."""

    def __init__(self, spark: SparkSession, path: str):
        manifest = broadcast(spark.read.parquet(f"{path}/manifest"))
        shards = spark.read.parquet(f"{path}/shards").join(manifest, "part")
        self._shards = shards.withColumn("start", col("part_start") + col("offset"))
        self._id = (
            f"doc_id {shards.schema['doc_ids'].dataType.elementType.simpleString()}"
        )

    def documents(self) -> DataFrame:
        """Return each document's ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def decode_documents(shard: Shard) -> Iterator[dict]:
            tokens = shard.tokens.decode()
            for start, end in pairwise(
                run_bounds(shard.offsets[:-1] // _TOKENS_PER_CHUNK)
            ):
                offsets = shard.offsets[start : end + 1]
                ids = tokens[offsets[0] : offsets[-1]].astype("<u4")
                yield {
                    "doc_id": shard.doc_ids[start:end],
                    "start": shard.start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_array(ids, offsets - offsets[0]),
                }

        return self._each(
            decode_documents, f"{self._id}, start BIGINT, n_tokens BIGINT, ids BINARY"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token`` at each global ``position``, skipping out-of-range positions."""
        targets = np.array(positions, np.int64)

        def lookup_tokens(shard: Shard) -> Iterator[dict]:
            hits = targets[
                (targets >= shard.start) & (targets < shard.start + shard.tokens.length)
            ]
            yield {"position": hits, "token": shard.tokens.access(hits - shard.start)}

        last_pos = col("start") + col("length") - 1
        has_target = exists(
            lit(targets), lambda pos: pos.between(col("start"), last_pos)
        )
        return self._each(lookup_tokens, "position BIGINT, token BIGINT", has_target)

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the corpus-wide ``count`` of each requested ``token``."""
        unique_tokens = np.unique(np.array(tokens, np.int64))

        def count_tokens(shard: Shard) -> Iterator[dict]:
            yield {"token": unique_tokens, "count": shard.tokens.count(unique_tokens)}

        shard_counts = self._each(count_tokens, "token BIGINT, count BIGINT")
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return each global ``position`` of a token, with its document id and ``offset`` in it."""

        def locate_token(shard: Shard) -> Iterator[dict]:
            ranks = np.arange(shard.tokens.count(np.array([token]))[0])
            for start in range(0, len(ranks), _TOKENS_PER_CHUNK):
                positions = shard.tokens.select(
                    token, ranks[start : start + _TOKENS_PER_CHUNK]
                )
                doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
                yield {
                    "position": shard.start + positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": positions - shard.offsets[doc_indices],
                }

        return self._each(locate_token, f"position BIGINT, {self._id}, offset BIGINT")

    def _each(
        self,
        query_fn: Callable[[Shard], Iterator[dict]],
        schema: str,
        where: Column | str = "true",
    ) -> DataFrame:
        def query_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    tokens = WaveletMatrix(
                        row["planes"].as_buffer(), row["length"].as_py()
                    )
                    offsets = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
                    shard = Shard(
                        row["start"].as_py(), tokens, row["doc_ids"].values, offsets
                    )
                    yield from map(pa.record_batch, query_fn(shard))

        return self._shards.where(where).mapInArrow(query_shards, schema)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize each document, append ``end_id``, and write the sequence to a new directory.

    ``tokenizer_path`` is a ``tokenizers`` JSON file. It is broadcast, so executors do not need a
    local copy. A shard holds at most ``shard_tokens`` tokens plus the rest of its last document.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _encode(batches, Encoder(tokenizer_json.value), end_id, shard_tokens)
        for _, shard_chunks in groupby(
            chunks, lambda chunk: chunk.offset // shard_tokens
        ):
            yield _build_shard_row(list(shard_chunks))

    texts = docs.select(col(id_col).alias("id"), sanitize_utf8(text_col).alias("text"))
    schema = (
        "part BIGINT, offset BIGINT, length BIGINT, planes BINARY,"
        f" doc_ids ARRAY<{texts.schema['id'].dataType.simpleString()}>, doc_lengths ARRAY<BIGINT>"
    )
    options = {
        "maxRecordsPerFile": 1,
        "compression": "zstd",
        "parquet.enable.dictionary": False,
    }
    _range_partition_docs(texts).mapInArrow(build_shards, schema).write.options(
        **options
    ).parquet(f"{path}/shards")
    shards = spark.read.schema(schema).parquet(f"{path}/shards")
    partition_offsets(shards, col("length")).write.parquet(f"{path}/manifest")
    return TokenStore(spark, path)


class _EncodedChunk(NamedTuple):
    offset: int
    tokens: np.ndarray
    doc_ids: pa.Array
    doc_lengths: np.ndarray


def _range_partition_docs(texts: DataFrame) -> DataFrame:
    """Range-partition and sort documents, with one partition per core subject to size limits."""
    num_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    spark = texts.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_bytes / _MIN_PARTITION_BYTES),
    )
    # Use the input partition id as the last key so duplicate rows can span several partitions.
    keyed = texts.withColumns(
        {"hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    sort_keys = asc_nulls_last("id"), "hash", "origin"
    partitioned = keyed.repartitionByRange(
        max(parallelism, required_task_count(spark, num_bytes)), *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys).select("id", "text")


def _encode(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[_EncodedChunk]:
    """Tokenize a partition's documents into chunks that never cross a shard boundary."""
    base_offset = 0
    for docs in rebatch_by_size(batches, "text", _BYTES_PER_CHUNK):
        ids, offsets = encoder.encode(docs["text"])
        tokens = np.insert(ids, offsets[1:], end_id)
        tokens = tokens.astype(np.min_scalar_type(tokens.max()))
        offsets = offsets + np.arange(len(offsets))
        for start, end in pairwise(
            run_bounds((base_offset + offsets[:-1]) // shard_tokens)
        ):
            bounds = offsets[start : end + 1]
            doc_ids = docs["id"].take(np.arange(start, end))
            yield _EncodedChunk(
                base_offset + int(bounds[0]),
                tokens[bounds[0] : bounds[-1]],
                doc_ids,
                np.diff(bounds),
            )
        base_offset += len(tokens)
        pa.default_memory_pool().release_unused()


def _build_shard_row(chunks: Sequence[_EncodedChunk]) -> pa.RecordBatch:
    offsets, tokens, doc_ids, doc_lengths = zip(*chunks)
    list_offsets = np.array([0, sum(map(len, doc_ids))])
    return pa.record_batch(
        {
            "part": [TaskContext.get().partitionId()],
            "offset": [offsets[0]],
            "length": [sum(map(len, tokens))],
            "planes": [build_bit_planes(np.concatenate(tokens))],
            "doc_ids": list_array(pa.concat_arrays(doc_ids), list_offsets),
            "doc_lengths": list_array(np.concatenate(doc_lengths), list_offsets),
        }
    )
