"""Split texts into segments so that identical byte windows can be co-located cheaply.

A window's key is its minimizer: the minimum hash over its k-mers (short fixed-length substrings).
Identical windows have the same key, and adjacent windows usually do too. A segment is a run of
windows that share one minimizer, and is shuffled as a single string rather than one per window.

A segment table has the columns ``key``, ``doc_id``, ``text_key``, ``start``, ``reach`` and
``text``. A segment that repeats consecutively, as in periodic text, is stored once; its last
occurrence starts ``reach`` bytes after the first.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pacekeeper.llm.arrays import (
    flatten_binary,
    mix64,
    concat_ranges,
    sliding_min,
    gather_substrings,
    unaligned_view,
)
from pacekeeper.llm.texts import TEXT_BATCH_BYTES

MINIMIZER_BYTES = 20

# A segment with more occurrences than this is considered hot. This only affects performance.
HOT_KEY_THRESHOLD = 16

# Number of windows per block, chosen so that their hashes fit in the CPU cache.
_BLOCK_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def segments_per_byte(window: int) -> float:
    """Return the expected minimizer density of non-repetitive text."""
    return 2 / (window - MINIMIZER_BYTES + 2)


def split_into_segments(
    batch: pa.RecordBatch,
    window: int,
    crowded: np.ndarray,
    pass_index: int = 0,
    num_passes: int = 1,
) -> Iterator[pa.Table]:
    """Yield segment tables that cover every window whose key is assigned to ``pass_index``.

    ``crowded`` holds the sorted hot keys. A window with a hot key becomes its own segment, keyed by
    all of its bytes, which spreads the contexts of a common phrase across shards. If the texts are
    passages of longer texts, a ``start`` column gives the offset of each.
    """
    data, offsets = flatten_binary(batch["text"])
    blocks, buffered_bytes = [], 0
    for block_start in range(0, len(data) - window + 1, _BLOCK_SIZE):
        starts, counts, keys = _find_block_runs(data, offsets, block_start, window)
        in_pass = keys % np.uint64(num_passes) == pass_index
        blocks.append(
            _split_hot_key_runs(
                data, starts[in_pass], counts[in_pass], keys[in_pass], window, crowded
            )
        )
        buffered_bytes += len(blocks[-1][0]) * window
        if buffered_bytes >= 2 * TEXT_BATCH_BYTES:
            yield _table(batch, *map(np.concatenate, zip(*blocks)), window)
            blocks, buffered_bytes = [], 0
    if buffered_bytes:
        yield _table(batch, *map(np.concatenate, zip(*blocks)), window)


def iter_minimizer_runs(
    batch: pa.RecordBatch, window: int, kmer_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the start, end and key of each run of windows sharing a ``kmer_size``-byte minimizer.

    Positions are relative to the batch's first byte. Each chunk covers a few megabytes of text.
    """
    data, offsets = flatten_binary(batch["text"])
    block_starts = range(0, len(data) - window + 1, _BLOCK_SIZE)
    blocks_per_chunk = TEXT_BATCH_BYTES // _BLOCK_SIZE
    for first_block in range(0, len(block_starts), blocks_per_chunk):
        blocks = []
        for block_start in block_starts[first_block : first_block + blocks_per_chunk]:
            starts, counts, keys = _find_block_runs(
                data, offsets, block_start, window, kmer_size
            )
            is_boundary = np.ones(len(keys) + 1, bool)
            is_boundary[1:-1] = (keys[1:] != keys[:-1]) | (
                np.diff(starts) != counts[:-1]
            )
            ends = starts + counts + window - 1
            blocks.append(
                (
                    starts[is_boundary[:-1]],
                    ends[is_boundary[1:]],
                    keys[is_boundary[:-1]],
                )
            )
        yield tuple(map(np.concatenate, zip(*blocks)))


def deduplicate_hot_segments(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the retained and duplicate segments, keeping hot ones only for their smallest id."""
    texts = segments["text"].combine_chunks().dictionary_encode()
    codes = texts.indices.to_numpy()
    doc_ids = segments["doc_id"].to_numpy()
    min_doc_ids = np.full(len(texts.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_duplicate = (np.bincount(codes)[codes] > HOT_KEY_THRESHOLD) & (
        doc_ids > min_doc_ids[codes]
    )
    return segments.filter(~is_duplicate), segments.filter(is_duplicate)


def _find_block_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    block_start: int,
    window: int,
    kmer_size: int = MINIMIZER_BYTES,
) -> tuple[np.ndarray, ...]:
    """Return the start, window count and key of each segment in the block at ``block_start``."""
    uint64_values = unaligned_view(
        data[block_start : block_start + _BLOCK_SIZE + window - 1], "<u8"
    ).copy()
    num_kmers = len(uint64_values) - kmer_size + 8
    kmer_hashes = _combine_hashes(
        [
            uint64_values[offset : offset + num_kmers]
            for offset in _uint64_read_offsets(kmer_size)
        ]
    )
    keys = sliding_min(kmer_hashes, window - kmer_size + 1)
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = (keys[1:] != keys[:-1]) | (
        kmer_hashes[: len(keys) - 1] == keys[:-1]
    )
    text_bounds = (
        offsets[
            slice(
                *np.searchsorted(
                    offsets, [block_start, block_start + _BLOCK_SIZE + window]
                )
            )
        ]
        - block_start
    )
    split_points = np.concatenate([text_bounds, text_bounds - window + 1])
    is_run_start[split_points[(split_points >= 0) & (split_points < len(keys))]] = True
    starts = np.flatnonzero(is_run_start)
    counts = np.diff(starts, append=len(keys))
    in_one_text = (
        block_start + starts + window
        <= offsets[np.searchsorted(offsets, block_start + starts, "right")]
    )
    return (
        block_start + starts[in_one_text],
        counts[in_one_text],
        mix64(keys[starts[in_one_text]]),
    )


def _split_hot_key_runs(
    data: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    keys: np.ndarray,
    window: int,
    crowded: np.ndarray,
) -> tuple[np.ndarray, ...]:
    is_hot = np.searchsorted(crowded, keys) != np.searchsorted(crowded, keys, "right")
    if not is_hot.any():
        return starts, counts, keys
    num_splits = np.where(is_hot, counts, 1)
    starts = concat_ranges(starts, num_splits)
    counts, keys, is_split = (
        np.repeat(values, num_splits) for values in (counts, keys, is_hot)
    )
    uint64_values = [
        unaligned_view(data, "<u8")[starts[is_split] + offset]
        for offset in _uint64_read_offsets(window)
    ]
    counts[is_split], keys[is_split] = 1, mix64(_combine_hashes(uint64_values))
    return starts, counts, keys


def _uint64_read_offsets(size: int) -> list[int]:
    """Return the offsets of the 8-byte reads needed to cover ``size`` bytes."""
    return [*range(0, size - 8, 8), size - 8]


def _combine_hashes(parts: list[np.ndarray]) -> np.ndarray:
    hashes = np.full(len(parts[0]), _HASH_MULTIPLIER)
    for part in parts:
        hashes ^= hashes >> np.uint64(32)
        hashes += part
        hashes *= _HASH_MULTIPLIER
    return hashes


def _table(
    batch: pa.RecordBatch,
    starts: np.ndarray,
    counts: np.ndarray,
    keys: np.ndarray,
    window: int,
) -> pa.Table:
    data, offsets = flatten_binary(batch["text"])
    texts = gather_substrings(data, starts, counts + window - 1)
    same_text = pc.equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
    is_repeat = same_text & (np.diff(starts) == counts[:-1])
    first_indices = np.flatnonzero(~np.r_[False, is_repeat])
    last_indices = np.flatnonzero(~np.r_[is_repeat, False])
    rows = np.searchsorted(offsets, starts[first_indices], "right") - 1
    positions = starts[first_indices] - offsets[rows]
    if "start" in batch.column_names:
        positions += batch["start"].to_numpy()[rows]
    return pa.table(
        {
            "key": keys[first_indices],
            "doc_id": batch["doc_id"].take(rows),
            "text_key": batch["text_key"].take(rows),
            "start": positions.astype(np.int32),
            "reach": (starts[last_indices] - starts[first_indices]).astype(np.int32),
            "text": texts.take(first_indices),
        }
    )
