"""Count tokens per section or field from a single encoding of the whole document.

Tokens merge across section boundaries, so encoding sections separately would not match what a model
sees. Instead, each document is encoded once, every token is mapped back to its character span, and
the spans are interval-joined to the sections within the task. A token that crosses a section
boundary, into another section or into text outside any section, is attributed by a rule:

- ``start``: entirely to the interval containing its first character.
- ``overlap``: entirely to the interval with the largest overlap, with ties going to the earliest.
- ``proportional``: to each interval in proportion to its share of the token's characters.

Under every rule, section and unattributed counts sum to the document total. A token holding only
some bytes of a character covers that character. Null or empty text has no tokens. Every row is
counted independently, whether its id is null, duplicated or unique. No shuffle is required.
"""

import base64
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    length,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from tickloom.llm.arrays import (
    flatten_strings,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_size,
)
from tickloom.llm.corpus import sanitize_utf8

ATTRIBUTION_RULES = ("start", "overlap", "proportional")

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BYTES_PER_BATCH = 1 << 19
_SECTION_SCHEMA = "start BIGINT, end BIGINT, name STRING"
_TOKEN_COUNTS_SCHEMA = (
    "n_tokens BIGINT, n_crossing BIGINT, unattributed DOUBLE,"
    f" sections ARRAY<STRUCT<{_SECTION_SCHEMA}, tokens DOUBLE>>"
)


def make_section(name: str, start: Column, end: Column) -> Column:
    """Build a struct for a named span of code points, zero-based and end-exclusive."""
    return struct(start, end, lit(name)).cast(f"STRUCT<{_SECTION_SCHEMA}>")


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate string columns (null as empty) and return the text and each field's section."""
    texts = [sanitize_utf8(field) for field in fields]
    sections = []
    start = lit(0)
    for field, text in zip(fields, texts):
        sections.append(make_section(field, start, start + length(text)))
        start = start + length(text) + len(separator)
    return concat_ws(separator, *texts), array(*sections)


def count_tokens(
    docs: DataFrame,
    text: Column | str,
    sections: Column | str,
    ranks_path: str,
    *,
    rule: str = "overlap",
    pattern: str = SPLIT_PATTERN,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_crossing``, ``unattributed`` and ``sections``.

    ``sections`` is an array of ``make_section`` structs, returned in text order with a ``tokens``
    count. Sections with a null start or end are dropped; the rest are clipped to the text and to
    the end of any earlier section. The vocabulary's rank file is broadcast, so executors do not
    need access to it.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}, not {rule!r}")
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(
        Path(ranks_path).read_bytes()
    )

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = _Vocabulary(broadcast_ranks.value, pattern)
        for batch in rebatch_by_size(batches, "text", _BYTES_PER_BATCH):
            yield _attribute_tokens(batch, *vocabulary.spans(batch["text"]), rule)

    valid_sections = F.filter(
        sections, lambda s: s.start.isNotNull() & s.end.isNotNull()
    )
    projected_sections = transform(
        valid_sections, lambda s: struct(s.start, s.end, s["name"])
    )
    sorted_sections = sort_array(
        coalesce(projected_sections.cast(f"ARRAY<STRUCT<{_SECTION_SCHEMA}>>"), array())
    )
    rows = docs.select(id_col, sanitize_utf8(text), sorted_sections).toDF(
        "id", "text", "sections"
    )
    schema = StructType([rows.schema["id"], *StructType.fromDDL(_TOKEN_COUNTS_SCHEMA)])
    return rows.mapInArrow(count_partition_tokens, schema).withColumnRenamed(
        "id", id_col
    )


class _Vocabulary:
    def __init__(self, ranks: bytes, pattern: str):
        lines = map(bytes.split, ranks.splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._pattern = pattern
        self._encoding = self._split_by(pattern)
        self._sizes = np.zeros(max(self._ranks.values()) + 1, np.int64)
        self._sizes[list(self._ranks.values())] = list(map(len, self._ranks))

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end as code point offsets into the concatenated texts."""
        token_ids = np.concatenate([self._encode(text) for text in texts.to_pylist()])
        byte_offsets = lengths_to_offsets(self._sizes[token_ids])
        cumulative_chars = np.cumsum(flatten_strings(texts)[0] & 0xC0 != 0x80)
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's pre-tokenizer fails on runs of about a million whitespace characters.
            pieces = regex.findall(self._pattern, text)
            return np.concatenate(
                [self._unsplit.encode_to_numpy(piece) for piece in pieces]
            )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._split_by("(?s).+")

    def _split_by(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "counting", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def _attribute_tokens(
    docs: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray, rule: str
) -> pa.RecordBatch:
    """Split the texts into alternating gap and section intervals and attribute tokens to them."""
    doc_offsets = lengths_to_offsets(pc.utf8_length(docs["text"]).to_numpy())
    sections = docs["sections"].flatten()
    section_counts = docs["sections"].value_lengths().to_numpy()
    doc_indices = np.repeat(np.arange(len(docs)), section_counts)
    interval_offsets = lengths_to_offsets(2 * section_counts + 1)
    section_intervals = doc_indices + 2 * np.arange(len(sections)) + 1
    bounds = np.zeros(interval_offsets[-1] + 1, np.int64)
    bounds[interval_offsets] = doc_offsets
    for indices, field_name in (
        (section_intervals, "start"),
        (section_intervals + 1, "end"),
    ):
        raw_offsets = sections.field(field_name).to_numpy()
        bounds[indices] = doc_offsets[doc_indices] + np.clip(
            raw_offsets, 0, np.diff(doc_offsets)[doc_indices]
        )
    bounds = np.maximum.accumulate(bounds)

    token_counts, crossing = _allocate_tokens_to_intervals(starts, ends, bounds, rule)
    clipped_bounds = [
        bounds[indices] - doc_offsets[doc_indices]
        for indices in (section_intervals, section_intervals + 1)
    ]
    fields = [*clipped_bounds, sections.field("name"), token_counts[section_intervals]]
    section_structs = pa.StructArray.from_arrays(
        fields, ["start", "end", "name", "tokens"]
    )
    token_counts[section_intervals] = 0
    return pa.record_batch(
        {
            "id": docs["id"],
            "n_tokens": np.diff(np.searchsorted(starts, doc_offsets)),
            "n_crossing": np.diff(np.searchsorted(starts[crossing], doc_offsets)),
            "unattributed": np.add.reduceat(token_counts, interval_offsets[:-1]),
            "sections": list_array(section_structs, lengths_to_offsets(section_counts)),
        }
    )


def _allocate_tokens_to_intervals(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count per interval and the indices of tokens that cross a boundary."""
    first_interval, last_interval = (
        np.searchsorted(bounds, endpoints, "right") - 1
        for endpoints in (starts, ends - 1)
    )
    crossing = np.flatnonzero(first_interval != last_interval)
    intervals_spanned = last_interval[crossing] - first_interval[crossing] + 1
    token_indices = np.repeat(crossing, intervals_spanned)
    interval_indices = concat_ranges(first_interval[crossing], intervals_spanned)
    overlap = np.minimum(ends[token_indices], bounds[interval_indices + 1])
    overlap -= np.maximum(starts[token_indices], bounds[interval_indices])
    if rule == "proportional":
        weights = overlap / (ends[token_indices] - starts[token_indices])
    else:
        order = (
            np.lexsort([-overlap, token_indices])
            if rule == "overlap"
            else np.arange(len(token_indices))
        )
        weights = np.zeros(len(token_indices))
        weights[order[lengths_to_offsets(intervals_spanned)[:-1]]] = 1
    token_counts = np.bincount(
        np.delete(first_interval, crossing), minlength=len(bounds) - 1
    ).astype(float)
    np.add.at(token_counts, interval_indices, weights)
    return token_counts, crossing
