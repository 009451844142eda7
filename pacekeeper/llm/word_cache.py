"""Cache token ids so that each distinct word in a partition is tokenized once.

Byte-level BPE splits text with a regex and encodes the matches separately. Some match boundaries
can be detected from just two bytes. Splitting there gives words whose token ids don't depend on
context, and most of those words are cache hits.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pacekeeper.llm.arrays import to_binary_array, flatten_binary, iter_chunk_bounds
from pacekeeper.llm.texts import TEXT_BATCH_BYTES

# The pre-tokenization pattern of GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are stored as little-endian unsigned 32-bit integers, packed into one binary value.
TOKEN = np.dtype("<u4")

CACHE_BYTES = 32 << 20

# The UTF-8 lead bytes of non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


def find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets, 0 to ``len(data)``, where a split preserves the regex matches.

    A safe boundary follows a run of ASCII letters, or precedes the space before a visible character.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = data > 0x20
    for lead_byte in _WIDE_SPACE_LEADS:
        is_visible &= data != lead_byte
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[:-2] |= (data[:-1] == 0x20) & is_visible[1:]
    return is_boundary


def concat_by_offsets(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between consecutive ``offsets``."""
    data, part_offsets = flatten_binary(parts)
    return to_binary_array(data, part_offsets[offsets])


class WordCache:
    """Encodes texts using a cache over a function that maps distinct words to packed token ids."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]) -> None:
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, offsets = flatten_binary(texts)
        is_boundary = find_safe_boundaries(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        token_ids = pa.chunked_array(self._look_up(data, word_offsets), pa.binary())
        return concat_by_offsets(token_ids, np.searchsorted(word_offsets, offsets))

    def _look_up(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> Iterator[pa.Array]:
        for start, end in iter_chunk_bounds(word_offsets, TEXT_BATCH_BYTES):
            words = to_binary_array(
                data, word_offsets[start : end + 1]
            ).dictionary_encode()
            slots = self._slots(words.dictionary)
            yield self._ids.take(slots).take(words.indices)

    def _slots(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and inserting any misses."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            # Common words tend to appear early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        query_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        slots = np.full(len(words), -1)
        slots[query_indices[query_indices >= 0]] = np.flatnonzero(query_indices >= 0)
        if len(new_words := words.filter(slots < 0)):
            slots[slots < 0] = len(self._words) + np.arange(len(new_words))
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        return slots
