"""Deduplicate substrings across documents with a distributed suffix array.

A byte is removed if it lies in a byte window that also occurs in a document with a lower id. Equal
windows are adjacent in the suffix array, which is partitioned into buckets by each window's anchor
(see ``excerpts``) and sorted per bucket (see ``suffix_sort``). Documents are batched into
compressed *packs*. A pack and a bucket exchange at most one row each way in each of two phases:

1. The pack sends its anchor hashes, and the bucket reports which occur elsewhere. A window whose
   anchor is in no other document cannot be a duplicate, so most suffixes are never shuffled.
2. The pack sends the deduplicated excerpts around the remaining anchors, and the bucket sorts their
   suffixes to report which windows are first occurrences.

To handle skew, windows of an anchor too frequent for one bucket are partitioned by full content.

Texts are treated as UTF-8 bytes (null as empty), so a removal may split a character. Duplicates
within one document, or between rows with the same id, are not removed. Null ids sort last.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tickloom.llm.arrays import (
    binary_array,
    flatten_strings,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    rebatch_by_size,
)
from tickloom.llm.excerpts import Excerpts, Expansion, Texts
from tickloom.llm.rows import shuffle_by
from tickloom.llm.suffix_sort import MAX_DEPTH, sort_suffixes
from tickloom.session import materialize

WINDOW_BYTES = 50
PACK_BYTES = 8 << 20
ANCHOR_SKEW_THRESHOLD = 20_000

_PACKS_PER_BUCKET = 2
_BUCKETS_PER_CORE = 4
_SUFFIXES_PER_BATCH = 100_000
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_UNIQUE, _SHARED, _CROWDED = range(3)
_PACK_SCHEMA = "ids ARRAY<BIGINT>, size INT, texts BINARY"
_ROUTE_SCHEMA = "pack BIGINT, bucket BIGINT"
_RESULT_SCHEMA = "id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start BIGINT, end BIGINT>>, kept BINARY"


def deduplicate_substrings(
    docs: DataFrame,
    *,
    window: int = WINDOW_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    pack_bytes: int = PACK_BYTES,
    crowded_anchor: int = ANCHOR_SKEW_THRESHOLD,
) -> DataFrame:
    """Return each row's integer id, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    Spans are maximal, zero-based and end-exclusive. ``pack_bytes`` and the skew threshold
    ``crowded_anchor`` only affect how the work is distributed.
    """
    if not 1 <= window <= MAX_DEPTH:
        raise ValueError(f"A window has from 1 to {MAX_DEPTH} bytes")
    text = coalesce(col(text_col).cast("binary"), lit(b""))
    texts = docs.select(col(id_col).cast("long").alias("id"), text.alias("text"))
    packs = texts.mapInArrow(partial(_pack_documents, pack_bytes), _PACK_SCHEMA)
    packs = materialize(packs.withColumn("pack", monotonically_increasing_id()))
    corpus_bytes = packs.agg(F.sum("size")).first()[0] or 0
    min_buckets = corpus_bytes / (_PACKS_PER_BUCKET * pack_bytes)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    search = _DuplicateSearch(
        window, max(math.ceil(min_buckets), _BUCKETS_PER_CORE * cores), crowded_anchor
    )

    anchors = packs.mapInArrow(
        search.send_anchors, f"{_ROUTE_SCHEMA}, tags BINARY, counts BINARY"
    )
    classified_packs = _with_bucket_responses(
        packs, anchors, search.tally, "kinds", corpus_bytes
    )
    excerpts = classified_packs.mapInArrow(
        search.send_excerpts, f"{_ROUTE_SCHEMA}, texts BINARY"
    )
    flagged_packs = _with_bucket_responses(
        classified_packs, excerpts, search.judge, "firsts", corpus_bytes
    )
    return flagged_packs.mapInArrow(search.cut, _RESULT_SCHEMA).withColumnRenamed(
        "id", id_col
    )


def _pack_documents(
    pack_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_size(batches, "text", pack_bytes):
        data, offsets = flatten_strings(docs["text"])
        texts = Texts(
            docs["id"].fill_null(_NULL_ID_SENTINEL).to_numpy(), np.diff(offsets), data
        )
        ids = list_array(docs["id"], np.array([0, len(docs)]))
        size = pa.array([len(data)], pa.int32())
        yield pa.record_batch({"ids": ids, "size": size, "texts": [texts.compress()]})


def _with_bucket_responses(
    packs: DataFrame,
    requests: DataFrame,
    handler: Callable[[pa.Table], pa.Array],
    output_col: str,
    corpus_bytes: int,
) -> DataFrame:
    """Apply ``handler`` to each bucket's requests and join responses to packs in bucket order."""

    def process_bucket(rows: pa.Table) -> pa.Table:
        return rows.select(["pack", "bucket"]).append_column("answer", handler(rows))

    requests_by_bucket = shuffle_by(requests, "bucket", corpus_bytes).groupBy("bucket")
    responses = requests_by_bucket.applyInArrow(
        process_bucket, f"{_ROUTE_SCHEMA}, answer BINARY"
    )
    responses_by_pack = shuffle_by(responses, "pack", corpus_bytes).groupBy("pack")
    sorted_responses = sort_array(collect_list(struct("bucket", "answer")))["answer"]
    return packs.join(
        responses_by_pack.agg(sorted_responses.alias(output_col)), "pack", "left"
    )


def _iter_packs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Texts]]:
    for batch in batches:
        for i in range(len(batch)):
            (row,) = batch.slice(i, 1).to_pylist()
            yield row, Texts.decompress(row["texts"])


@dataclass(frozen=True)
class _DuplicateSearch:
    """Per-pack and per-bucket search stages. A pack's excerpts are recomputed deterministically."""

    window: int
    buckets: int
    crowded_anchor: int

    def send_anchors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for row, texts in _iter_packs(batches):
            keys, counts = np.unique(self._addressed(texts).keys, return_counts=True)
            bounds = run_bounds(keys >> 32)
            buckets = keys[bounds[:-1]] >> 32
            route = {"pack": np.full(len(buckets), row["pack"]), "bucket": buckets}
            tags, counts = (
                binary_array(values.astype("<u4"), bounds) for values in (keys, counts)
            )
            yield pa.record_batch(route | {"tags": tags, "counts": counts})

    def tally(self, rows: pa.Table) -> pa.Array:
        """Classify anchors as unique, shared or skewed. Hash collisions only add extra work."""
        (tags, offsets), (counts, _) = flatten_strings(rows["tags"]), flatten_strings(
            rows["counts"]
        )
        _, anchor_indices, pack_counts = np.unique(
            tags.view("<u4"), return_inverse=True, return_counts=True
        )
        is_skewed = (
            np.bincount(anchor_indices, counts.view("<u4")) > self.crowded_anchor
        )
        kinds = np.select([is_skewed, pack_counts > 1], [_CROWDED, _SHARED], _UNIQUE)
        return binary_array(kinds.astype(np.uint8)[anchor_indices], offsets // 4)

    def send_excerpts(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for row, texts in _iter_packs(batches):
            _, outgoing, _ = self._candidates(texts, row["kinds"])
            bounds = run_bounds(outgoing.keys)
            parts = (
                texts.cut_out(outgoing.take(slice(*b)), self.window)
                for b in pairwise(bounds)
            )
            blobs = pa.array([part.compress() for part in parts], pa.binary())
            route = {
                "pack": np.full(len(blobs), row["pack"]),
                "bucket": outgoing.keys[bounds[:-1]],
            }
            yield pa.record_batch(route | {"texts": blobs})

    def judge(self, rows: pa.Table) -> pa.Array:
        """Return a bitmap per row flagging the windows found in no document with a lower id."""
        parts = [Texts.decompress(blob.as_py()) for blob in rows["texts"]]
        texts = Texts.concatenate(parts)
        starts = lengths_to_offsets(texts.lengths)[:-1]
        window_counts = texts.lengths - self.window + 1
        distinct, expand = texts.collapse(
            Excerpts(starts, window_counts, texts.ids, starts), self.window
        )
        flags = expand(self._first_windows(texts.cut_out(distinct, self.window)))
        bounds = lengths_to_offsets(window_counts)[
            lengths_to_offsets([len(part.ids) for part in parts])
        ]
        return pa.array(
            [
                np.packbits(row_flags).tobytes()
                for row_flags in np.split(flags, bounds[1:-1])
            ]
        )

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, texts in _iter_packs(batches):
            candidates, outgoing, expand = self._candidates(texts, row["kinds"])
            counts = np.diff(
                lengths_to_offsets(outgoing.windows)[run_bounds(outgoing.keys)]
            )
            bits = np.unpackbits(np.frombuffer(b"".join(row["firsts"] or []), np.uint8))
            is_first = bits.view(bool)[
                concat_ranges(8 * lengths_to_offsets(-(-counts // 8))[:-1], counts)
            ]
            duplicate_starts = concat_ranges(candidates.starts, candidates.windows)[
                ~expand(is_first)
            ]
            result = {"id": pa.array(row["ids"], pa.int64()), "n_bytes": texts.lengths}
            yield pa.record_batch(result | self._without(texts, duplicate_starts))

    def _addressed(self, texts: Texts) -> Excerpts:
        """Return all excerpts, keyed by the anchor's bucket and 32 more bits of its hash."""
        excerpts, _ = texts.excerpts(self.window)
        tags = excerpts.keys.astype(np.uint32)
        return excerpts._replace(keys=self._bucket(excerpts.keys) << 32 | tags)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32).astype(np.int64) % self.buckets

    def _candidates(
        self, texts: Texts, responses: list[bytes] | None
    ) -> tuple[Excerpts, Excerpts, Expansion]:
        """Select the excerpts that may contain duplicates.

        Returns the candidates, the deduplicated excerpts to send (ordered by bucket), and a
        function that maps flags for the sent windows back to the candidates' windows.
        """
        excerpts = self._addressed(texts)
        _, anchor_indices = np.unique(excerpts.keys, return_inverse=True)
        kinds = np.frombuffer(b"".join(responses or []), np.uint8)
        is_shared = kinds != _UNIQUE
        anchor_doc_ids = np.zeros(len(kinds), np.int64)
        anchor_doc_ids[anchor_indices] = excerpts.ids
        is_shared[anchor_indices[anchor_doc_ids[anchor_indices] != excerpts.ids]] = True
        buckets = np.where(kinds[anchor_indices] == _CROWDED, -1, excerpts.keys >> 32)
        candidates = excerpts._replace(keys=buckets).take(is_shared[anchor_indices])

        distinct, expand_distinct = texts.collapse(candidates, self.window)
        skewed = distinct.take(distinct.keys < 0)
        starts = concat_ranges(skewed.starts, skewed.windows)
        ids = skewed.ids.repeat(skewed.windows)
        hashes = texts.hashes(starts, self.window)
        single_windows = Excerpts(
            starts, np.ones_like(starts), ids, self._bucket(hashes)
        )
        combined = Excerpts(
            *map(np.concatenate, zip(single_windows, distinct.take(distinct.keys >= 0)))
        )
        outgoing, expand_outgoing = texts.collapse(combined, self.window)
        return (
            candidates,
            outgoing,
            lambda is_first: expand_distinct(expand_outgoing(is_first)),
        )

    def _first_windows(self, texts: Texts) -> np.ndarray:
        """Sort all window suffixes and flag those with the lowest id among equal windows."""
        excerpts, anchors = texts.excerpts(self.window)
        window_offsets = lengths_to_offsets(excerpts.windows)
        is_first = np.zeros(window_offsets[-1], bool)
        batch_ids = excerpts.keys.astype(np.uint32) % math.ceil(
            len(is_first) / _SUFFIXES_PER_BATCH
        )
        for batch_id in np.unique(batch_ids):
            indices = np.flatnonzero(batch_ids == batch_id)
            starts, window_counts, ids, keys = batch = excerpts.take(indices)
            batch_texts = texts.cut_out(batch, self.window)
            suffixes = concat_ranges(
                lengths_to_offsets(batch_texts.lengths)[:-1], window_counts
            )
            groups = concat_ranges(
                keys.view(np.int64) + starts - anchors[indices], window_counts
            )
            order, tie_bounds = sort_suffixes(
                batch_texts.data, suffixes, groups, self.window
            )
            doc_ids = ids.repeat(window_counts)[order]
            min_doc_ids = np.minimum.reduceat(doc_ids, tie_bounds[:-1]).repeat(
                np.diff(tie_bounds)
            )
            is_first[concat_ranges(window_offsets[indices], window_counts)[order]] = (
                doc_ids == min_doc_ids
            )
        return is_first

    def _without(
        self, texts: Texts, duplicate_starts: np.ndarray
    ) -> dict[str, pa.Array]:
        """Build each document's ``spans`` and ``kept`` bytes from sorted duplicate offsets."""
        offsets = lengths_to_offsets(texts.lengths)
        is_boundary = np.ones(len(duplicate_starts) + 1, bool)
        is_boundary[1:-1] = np.diff(duplicate_starts) > self.window
        is_boundary[np.searchsorted(duplicate_starts, offsets)] = True
        starts = duplicate_starts[is_boundary[:-1]]
        ends = duplicate_starts[is_boundary[1:]] + self.window
        span_offsets = np.searchsorted(starts, offsets)
        doc_starts = offsets[:-1].repeat(np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=offsets[-1]
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        kept_bytes = binary_array(
            texts.data[keep_mask],
            offsets - lengths_to_offsets(ends - starts)[span_offsets],
        )
        return {"spans": list_array(spans, span_offsets), "kept": kept_bytes}
