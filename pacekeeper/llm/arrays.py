"""Numpy and Arrow array helpers for code that runs on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The two multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_chunk_bounds(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Group segments into chunks of about ``chunk_size``, as half-open segment index ranges."""
    return pairwise(run_offsets(offsets[:-1] // chunk_size).tolist())


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the sliding-window minimum by repeatedly doubling the span covered."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def flatten_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of an Arrow binary array and the offsets of its values."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array at ``offsets`` into Arrow binary values holding each slice's raw bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def gather_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Copy byte ranges into a binary array. They may overlap and must be longer than 12 bytes."""
    # Arrow binary view layout for non-inlined values: length, 4-byte prefix, buffer index, offset.
    views = np.zeros((len(starts), 4), np.int32)
    views[:, 0], views[:, 1], views[:, 3] = (
        sizes,
        unaligned_view(data, "i4")[starts],
        starts,
    )
    buffers = [None, pa.py_buffer(views), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary_view(), len(starts), buffers).cast(
        pa.binary()
    )


def unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a zero-copy view of the ``dtype`` integer starting at each byte offset."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(count, dtype, data, strides=(1,))
