"""Wavelet matrix (Information Systems 47, 2015): a self-indexing integer sequence.

Each bit plane holds one bit of every value, most significant bit first. Between planes, values are
stably partitioned by the current bit, zeros first. *Rank* (counting set bits) maps a position to
the next level, and *select* (finding the n-th one or zero) maps it back to the previous level.
"""

from functools import cached_property

import numpy as np

from tickloom.llm.arrays import lengths_to_offsets

_BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)
_VALUES_PER_CHUNK = 1 << 16


class WaveletMatrix:
    """A sequence of ``length`` unsigned integers backed by the output of ``build_bit_planes``."""

    def __init__(self, planes: bytes | memoryview, length: int):
        self.length = length
        shape = -1, length // _BLOCK_BITS + 1, len(_WORD_STARTS)
        self._planes = np.frombuffer(planes, "<u8").reshape(shape)
        self._levels = range(len(self._planes))

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for level in self._levels:
            bits = self._ones(level, positions + 1) - self._ones(level, positions)
            values = 2 * values + bits
            positions = self._down(level, positions, bits)
        return values

    def rank(self, values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count each value's occurrences before the corresponding position in ``ends``."""
        return self._bottom(values, ends) - self._bottom(values, np.zeros_like(ends))

    def count(self, values: np.ndarray) -> np.ndarray:
        return self.rank(values, np.full(len(values), self.length))

    def select(self, value: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th ``value`` for each zero-based n in ``ranks``."""
        positions = self._bottom(np.array([value]), np.array([0])) + ranks
        for level in reversed(self._levels):
            positions = self._up(
                level, positions, value >> self._levels[-1] - level & 1
            )
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting the stable partitions, last plane first."""
        values = np.zeros(self.length, np.min_scalar_type((1 << len(self._levels)) - 1))
        for shift, plane in enumerate(self._planes[::-1]):
            bits = np.unpackbits(
                plane.view(np.uint8), count=self.length, bitorder="little"
            )
            zeros, ones = np.split(values, [self.length - np.count_nonzero(bits)])
            ones |= 1 << shift
            values = np.empty_like(values)
            for start in range(0, self.length, _VALUES_PER_CHUNK):
                is_one = bits[start : start + _VALUES_PER_CHUNK].view(bool)
                zero_idx = np.flatnonzero(~is_one)
                one_idx = np.flatnonzero(is_one)
                values[start:][zero_idx], zeros = (
                    zeros[: len(zero_idx)],
                    zeros[len(zero_idx) :],
                )
                values[start:][one_idx], ones = (
                    ones[: len(one_idx)],
                    ones[len(one_idx) :],
                )
        return values

    @cached_property
    def _directory(self) -> np.ndarray:
        """Rank directory: each plane's set-bit count before every 512-bit block, then its total."""
        return np.array(
            [
                lengths_to_offsets(np.bitwise_count(plane).sum(axis=1))
                for plane in self._planes
            ]
        )

    def _ones(self, level: int, ends: np.ndarray) -> np.ndarray:
        blocks, bit_offsets = np.divmod(ends, _BLOCK_BITS)
        widths = np.clip(bit_offsets[:, None] - _WORD_STARTS, 0, 64).astype(np.uint64)
        popcounts = np.bitwise_count(self._planes[level, blocks] << 64 - widths)
        return self._directory[level, blocks] + popcounts.sum(axis=1, dtype=np.int64)

    def _down(
        self, level: int, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        ones = self._ones(level, positions)
        return np.where(
            bits, self.length - self._directory[level, -1] + ones, positions - ones
        )

    def _up(self, level: int, targets: np.ndarray, bit: int) -> np.ndarray:
        """Invert ``_down`` by binary search, first across blocks and then within a block."""
        block_starts = np.arange(0, self.length + 1, _BLOCK_BITS)
        blocks = (
            np.searchsorted(self._down(level, block_starts, bit), targets, "right") - 1
        )
        positions = block_starts[blocks]
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self._down(level, positions + step, bit) <= targets)
        return positions

    def _bottom(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level in self._levels:
            positions = self._down(
                level, positions, values >> self._levels[-1] - level & 1
            )
        return np.where(values >> len(self._levels) == 0, positions, 0)


def build_bit_planes(values: np.ndarray) -> bytes:
    """Build one plane per bit of the max value, packed little-endian and padded to full blocks."""
    num_levels = max(int(values.max(initial=0)).bit_length(), 1)
    planes = np.zeros(
        (num_levels, (len(values) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8), np.uint8
    )
    for plane, shift in zip(planes, reversed(range(num_levels))):
        zeros, ones = [values[:0]], []
        for start in range(0, len(values), _VALUES_PER_CHUNK):
            chunk = values[start : start + _VALUES_PER_CHUNK]
            is_one = chunk & 1 << shift != 0
            packed = np.packbits(is_one, bitorder="little")
            plane[start // 8 :][: len(packed)] = packed
            zeros.append(chunk.compress(~is_one))
            ones.append(chunk.compress(is_one))
        values = np.concatenate(zeros + ones)
    return planes.tobytes()
