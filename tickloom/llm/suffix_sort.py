"""Sort suffixes with a mergesort that compares them by polynomial hashes.

Prefix hashes test substring equality in constant time, so a binary search finds the longest common
extension of two suffixes, and the next byte determines their order. Hashes can collide, so the
result is verified against the raw bytes and the sort is retried with another base if it is wrong.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.arrays import run_bounds

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)

# At 1,024 bytes or longer, some strings have hashes that collide modulo 2^64 for every base.
MAX_DEPTH = 512


class PrefixHashes:
    """Polynomial hashes, modulo 2^64, of all prefixes of a byte array."""

    def __init__(self, text: np.ndarray, base: int):
        self._text = text
        self._powers = np.cumprod(np.full(len(text), base, np.uint64))
        self._prefixes = np.cumulative_sum(text * self._powers, include_initial=True)

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair, up to ``limit``."""
        left_power = self._powers[left]
        right_power = self._powers[right]

        # Multiply each side by the other's starting power to align the two polynomials.
        def hash_difference(length: np.ndarray) -> np.ndarray:
            end_hashes = self._prefixes[left + length], self._prefixes[right + length]
            return end_hashes[0] * right_power - end_hashes[1] * left_power

        lcp = np.zeros(len(left), np.int64)
        initial_difference = hash_difference(lcp)
        for bit in reversed(range(limit.bit_length())):
            step = np.minimum(1 << bit, limit - lcp)
            lcp += step * (hash_difference(lcp + step) == initial_difference)
        return lcp

    def in_order(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return whether left <= right for each suffix pair, comparing ``depth`` bytes."""
        lcp = self.common_extension(left, right, depth - 1)
        return self._text[left + lcp] <= self._text[right + lcp]


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by group, then by their first ``depth`` bytes. None may be shorter than that.

    Returns the suffix array, as indices into ``starts``, and the boundaries of its runs of ties.
    """
    group_order = np.argsort(groups)
    bounds = run_bounds(groups[group_order])
    group_positions = np.arange(len(starts)) - np.repeat(bounds[:-1], np.diff(bounds))
    successors = np.flatnonzero(group_positions)
    prefixes = sliding_window_view(text, depth).view(f"S{depth}")[:, 0]
    for base in BASES:
        order = _mergesort(
            PrefixHashes(text, base), starts, group_order, group_positions, depth
        )
        previous = prefixes[starts[order[successors - 1]]]
        current = prefixes[starts[order[successors]]]
        if (previous <= current).all():
            return order, np.delete(
                np.arange(len(starts) + 1), successors[previous == current]
            )
    raise ArithmeticError("The suffixes' hashes collided with every base")


def _mergesort(
    hashes: PrefixHashes,
    starts: np.ndarray,
    order: np.ndarray,
    group_positions: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Run a bottom-up mergesort on all groups at once.

    ``group_positions`` holds each slot's index within its group. Each suffix in a right run is
    placed by its rank in the left run, and the left run's suffixes fill the remaining slots.
    """
    for level in range(int(group_positions.max(initial=0)).bit_length()):
        width = 1 << level
        is_right = (group_positions & width) > 0
        right = np.flatnonzero(is_right)
        suffixes = starts[order[right]]
        run_positions = group_positions[right] % width
        slots = right - run_positions - width
        for step in [*(1 << bit for bit in reversed(range(level))), 1]:
            slots += step * hashes.in_order(
                starts[order[slots + step - 1]], suffixes, depth
            )
        # Ranks only decrease on a hash collision; the running max keeps a permutation to verify.
        slots = np.maximum.accumulate(slots) + run_positions
        merged = np.full_like(order, -1)
        merged[slots] = order[right]
        merged[merged < 0] = order[~is_right]
        order = merged
    return order
