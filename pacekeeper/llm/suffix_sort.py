"""Sort suffixes by comparing polynomial hashes of their prefixes, and verify the result.

Prefix hashes test two substrings for equality in constant time. A binary search over them finds
the longest common prefix of two suffixes, and the next byte determines their order, so a comparison
takes logarithmic time. The merge sort vectorizes its comparisons as array operations.
"""

from collections.abc import Iterable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pacekeeper.llm.arrays import mix64, run_offsets, unaligned_view

# Odd bases for hashing modulo 2 ** 64, tried in order until a sort passes verification.
HASH_BASES = tuple(mix64(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1))

# Adversarial strings of 1024 bytes can collide under every such base.
MAX_DEPTH = 512

_LEADING_BITS = np.uint64(40)


class HashedText:
    """A byte array with precomputed prefix hashes."""

    def __init__(self, data: np.ndarray, base: int) -> None:
        self._data = data
        self._powers = np.cumprod(np.full(len(data), base, np.uint64))
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers, out=self._prefixes[1:])

    def common_extensions(
        self, left: np.ndarray, right: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return each suffix pair's longest common prefix length by hash, up to ``max_length``."""
        # Scale each side by the other's power to avoid modular division.
        left_scale = self._powers[right]
        right_scale = self._powers[left]

        def hash_difference(lengths: np.ndarray) -> np.ndarray:
            left_hash = self._prefixes[left + lengths]
            right_hash = self._prefixes[right + lengths]
            return left_hash * left_scale - right_hash * right_scale

        lcp = np.zeros(len(left), np.int64)
        initial_difference = hash_difference(lcp)
        for bit in reversed(range(max_length.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_length)
            lcp = np.maximum(
                lcp, candidate * (hash_difference(candidate) == initial_difference)
            )
        return lcp

    def in_order(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return True where the left suffix is <= the right, comparing the first ``depth`` bytes."""
        lcp = self.common_extensions(left, right, depth - 1)
        return self._data[left + lcp] <= self._data[right + lcp]


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    bases: Iterable[int] = HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by bucket (an integer below 2 ** 24), then by their first ``depth`` bytes.

    Returns the sort order as indexes into ``starts``, and the offsets within it of the runs of
    suffixes that match on all those bytes. Both are verified against the actual bytes, so a hash
    collision causes a retry, never a wrong result.
    """
    leading_bits = unaligned_view(data, ">u8")[starts] >> (
        np.uint64(64) - _LEADING_BITS
    )
    keys = buckets.astype(np.uint64) << _LEADING_BITS | leading_bits
    presorted = np.argsort(keys)
    group_offsets = run_offsets(keys[presorted])
    is_run_start = np.zeros(len(starts) + 1, bool)
    is_run_start[group_offsets] = True
    tied = np.flatnonzero(~is_run_start)
    strings = sliding_window_view(data, depth).view(f"S{depth}")[:, 0]
    for base in bases:
        order = _merge_sort(
            HashedText(data, base), starts, presorted.copy(), group_offsets, depth
        )
        previous = strings[starts[order[tied - 1]]]
        current = strings[starts[order[tied]]]
        if (previous <= current).all() and np.bincount(
            order, minlength=len(order)
        ).all():
            is_run_start[tied] = previous != current
            return order, np.flatnonzero(is_run_start)
    raise ArithmeticError("the suffixes' hashes collide under every base")


def _merge_sort(
    text: HashedText,
    starts: np.ndarray,
    order: np.ndarray,
    group_offsets: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Merge sort each group of ``order`` bottom-up, binary searching for ranks in the other run."""
    sizes = np.diff(group_offsets)
    positions = np.flatnonzero(np.repeat(sizes > 1, sizes))
    group_start, group_size = (
        np.repeat(arr[sizes > 1], sizes[sizes > 1])
        for arr in (group_offsets[:-1], sizes)
    )
    width = 1
    while len(positions):
        left = positions - ((positions - group_start) & (2 * width - 1))
        middle, end = (
            np.minimum(left + num_runs * width, group_start + group_size)
            for num_runs in (1, 2)
        )
        in_right_run = positions >= middle
        low = np.where(in_right_run, left, middle)
        high = np.where(in_right_run, middle, end)
        active = np.flatnonzero(low < high)
        while len(active):
            current = positions[active]
            probe = (low[active] + high[active]) >> 1
            pair = (
                starts[order[np.minimum(current, probe)]],
                starts[order[np.maximum(current, probe)]],
            )
            is_after = text.in_order(*pair, depth) == in_right_run[active]
            low[active[is_after]], high[active[~is_after]] = (
                probe[is_after] + 1,
                probe[~is_after],
            )
            active = active[low[active] < high[active]]
        order[positions + low - middle] = order[positions]
        width *= 2
        positions, group_start, group_size = (
            arr[group_size > width] for arr in (positions, group_start, group_size)
        )
    return order
