"""Split texts into excerpts to co-locate identical byte windows without shuffling every window.

The *anchor* of a window is its fixed-length substring with the lowest hash (a minimizer; see
Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004). Identical
windows have the same anchor at the same offset. An *excerpt* is a run of windows sharing an anchor.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import zstandard

from tickloom.llm.arrays import lengths_to_offsets, concat_ranges, run_bounds

_MIXER = np.uint64(0x9FB21C651E98DF25)
_POSITION_MASK = np.uint64(0xFFFF)
_WINDOWS_PER_BATCH = 1 << 15

Expansion = Callable[[np.ndarray], np.ndarray]


class Excerpts(NamedTuple):
    """Parallel arrays of excerpt start offsets, window counts, document ids and partition keys."""

    starts: np.ndarray
    windows: np.ndarray
    ids: np.ndarray
    keys: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Excerpts":
        return Excerpts(*(column[indices] for column in self))


@dataclass(frozen=True)
class Texts:
    """Concatenated byte strings with their lengths and document ids."""

    ids: np.ndarray
    lengths: np.ndarray
    data: np.ndarray

    def compress(self) -> bytes:
        header = np.concatenate([[len(self.ids)], self.ids, self.lengths], dtype="<i8")
        return zstandard.compress(header.tobytes() + self.data.tobytes())

    @staticmethod
    def decompress(blob: bytes) -> "Texts":
        raw = zstandard.decompress(blob)
        count = int.from_bytes(raw[:8], "little")
        ids, lengths = np.frombuffer(raw, "<i8", 2 * count, offset=8).reshape(2, count)
        return Texts(ids, lengths, np.frombuffer(raw, np.uint8)[8 + 16 * count :])

    @staticmethod
    def concatenate(parts: Sequence["Texts"]) -> "Texts":
        columns = zip(*((part.ids, part.lengths, part.data) for part in parts))
        return Texts(*map(np.concatenate, columns))

    def cut_out(self, excerpts: Excerpts, window: int) -> "Texts":
        lengths = excerpts.windows + window - 1
        return Texts(
            excerpts.ids, lengths, self.data[concat_ranges(excerpts.starts, lengths)]
        )

    def excerpts(self, window: int) -> tuple[Excerpts, np.ndarray]:
        """Return all excerpts in order, keyed by anchor hash, and their anchor positions."""
        size = max(window // 2 - 1, 1)
        anchors = _minimizer_positions(self.data, window, size)
        ends = np.cumsum(self.lengths)
        tail_lengths = np.minimum(self.lengths, window - 1)
        anchors[concat_ranges(ends - tail_lengths, tail_lengths)] = -1
        bounds = run_bounds(anchors)
        is_valid = anchors[bounds[:-1]] >= 0
        starts = bounds[:-1][is_valid]
        num_windows = np.diff(bounds)[is_valid]
        ids = self.ids[np.searchsorted(ends, starts, "right")]
        return (
            Excerpts(starts, num_windows, ids, self.hashes(anchors[starts], size)),
            anchors[starts],
        )

    def hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return a 64-bit hash of the ``size`` bytes at each start offset."""
        return _hash_columns(words[starts] for words in _word_views(self.data, size))

    def collapse(self, excerpts: Excerpts, window: int) -> tuple[Excerpts, Expansion]:
        """Deduplicate excerpts, keeping the minimum document id of each, and sort them by key.

        Also return a function that maps first-occurrence flags for the deduplicated excerpts'
        windows back to flags for all windows of the input excerpts.
        """
        starts, num_windows, ids, keys = excerpts
        bounds = starts, starts + num_windows - 1
        hashes = _hash_columns(
            [
                num_windows.astype(np.uint64),
                *(self.hashes(bound, window) for bound in bounds),
            ]
        )
        _, first_idx, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        canonical_idx = first_idx[inverse]
        is_collision = num_windows != num_windows[canonical_idx]
        for words in _word_views(self.data, window):
            for bound in bounds:
                is_collision |= words[bound] != words[bound[canonical_idx]]
        canonical_idx[is_collision] = np.flatnonzero(is_collision)

        unique_idx = np.flatnonzero(canonical_idx == np.arange(len(canonical_idx)))
        unique_idx = unique_idx[np.argsort(keys[unique_idx], kind="stable")]
        min_ids = ids.copy()
        flag_offsets = np.zeros_like(starts)
        np.minimum.at(min_ids, canonical_idx, ids)
        flag_offsets[unique_idx] = lengths_to_offsets(num_windows[unique_idx])[:-1]

        def expand_flags(is_first: np.ndarray) -> np.ndarray:
            has_min_id = np.repeat(ids == min_ids[canonical_idx], num_windows)
            return (
                is_first[concat_ranges(flag_offsets[canonical_idx], num_windows)]
                & has_min_id
            )

        return excerpts._replace(ids=min_ids).take(unique_idx), expand_flags


def _word_views(data: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield strided integer views whose i-th elements together cover ``data[i : i + size]``."""
    width = min(8, 1 << size.bit_length() - 1)
    words = np.ndarray(max(len(data) - width + 1, 0), f"<u{width}", data, strides=1)
    for offset in [*range(0, size - width, width), size - width]:
        yield words[offset:][: max(len(data) - size + 1, 0)]


def _hash_columns(columns: Iterator[np.ndarray] | Sequence[np.ndarray]) -> np.ndarray:
    hashes = _MIXER
    for column in columns:
        hashes = (hashes + column) * _MIXER
        hashes ^= hashes >> 29
    return hashes


def _minimizer_positions(data: np.ndarray, window: int, size: int) -> np.ndarray:
    """Return the position of each window's ``size``-byte minimizer, taking the leftmost on ties."""
    anchors = np.empty(len(data), np.int32)
    num_candidates = window - size + 1
    for start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        hashes = _hash_columns(
            _word_views(data[start : start + _WINDOWS_PER_BATCH + window - 1], size)
        )
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        anchors[start : start + len(minima)] = (minima & _POSITION_MASK) + start
    return anchors
