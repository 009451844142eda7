"""Encode very long words in overlapping windows to avoid the quadratic cost of stepwise BPE merges.

A token sequence is a word's encoding if and only if every adjacent pair is the encoding of its own
bytes. Two windows that share a token at the same offset can therefore be spliced at that token. In
typical text, adjacent windows do share one, so all fixed-stride windows are encoded in one batch.
In periodic text they may be misaligned; the next window then starts at a token boundary of the
previous one.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import accumulate, count

WINDOW_BYTES = 256
OVERLAP_BYTES = 64

# Token ids and their lengths in bytes.
Encoding = tuple[list[int], list[int]]


def encode_in_windows(
    words: Sequence[bytes], encode_batch: Callable[[list[bytes]], Iterator[Encoding]]
) -> list[list[int]]:
    """Return the ids ``encode_batch`` would give each full word, using batches of short windows."""
    mergers = [_WindowMerger(word) for word in words]
    cache = {}
    missing = {
        word[start : start + WINDOW_BYTES]
        for word in words
        for start in range(0, len(word) - OVERLAP_BYTES, WINDOW_BYTES - OVERLAP_BYTES)
    }
    while windows := list(missing):
        cache.update(zip(windows, encode_batch(windows), strict=True))
        missing = {merger.advance(cache) for merger in mergers} - {None}
    return [merger.ids for merger in mergers]


class _WindowMerger:
    """Builds a word's encoding incrementally by splicing windows onto the encoded prefix."""

    def __init__(self, word: bytes) -> None:
        self.ids: list[int] = []
        self._word, self._borders = word, [0]

    def advance(self, cache: Mapping[bytes, Encoding]) -> bytes | None:
        """Extend the prefix with cached windows; return the next window needed, or None if done."""
        while (reach := self._borders[-1]) < len(self._word):
            for start, stop in self._windows_beyond(reach):
                if (window := self._word[start:stop]) not in cache:
                    return window
                if self._splice(start, *cache[window]):
                    break
        return None

    def _windows_beyond(self, reach: int) -> Iterator[tuple[int, int]]:
        stride = WINDOW_BYTES - OVERLAP_BYTES
        aligned_start = max(reach - OVERLAP_BYTES, 0) // stride * stride
        yield aligned_start, aligned_start + WINDOW_BYTES
        for attempt in count():
            token_index = bisect_left(self._borders, reach - (OVERLAP_BYTES << attempt))
            yield self._borders[token_index], reach + stride

    def _splice(self, start: int, ids: list[int], sizes: list[int]) -> bool:
        offsets = list(accumulate(sizes, initial=start))
        for token_index, offset in enumerate(offsets[:-1]):
            prefix_index = bisect_left(self._borders, offset)
            if (
                not start
                or self._borders[prefix_index : prefix_index + 2]
                == offsets[token_index : token_index + 2]
            ):
                self.ids[prefix_index:], self._borders[prefix_index:] = (
                    ids[token_index:],
                    offsets[token_index:],
                )
                return True
        return False
