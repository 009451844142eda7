"""Byte-level BPE encoding and decoding, implemented as DuckDB queries inside each partition.

A recursive query holds one row per token of every uncached word. Each iteration joins adjacent
tokens to the merge table and merges each word's leftmost lowest-rank pair, until no mergeable pairs
remain. Decoding joins ids to the vocabulary and concatenates their bytes in order. The ids match
those that tiktoken produces for the same ranks without special tokens.

``encode_text``, ``decoded`` and ``round_trip`` are column expressions over whole texts of any
length. There is no shuffle: duplicate rows get identical results, other columns are unchanged, and
empty input gives empty output. Rank ties go to the leftmost pair. Invalid UTF-8 bytes are encoded
as U+FFFD.
"""

import base64
import re
import sys
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from functools import cache
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from pacekeeper.llm.arrays import (
    to_binary_array,
    flatten_binary,
    sizes_to_offsets,
    iter_chunk_bounds,
    concat_ranges,
    run_offsets,
)
from pacekeeper.llm.long_words import WINDOW_BYTES, Encoding, encode_in_windows
from pacekeeper.llm.texts import Batches, apply_text_udf, to_utf8_bytes
from pacekeeper.llm.word_cache import SPLIT_PATTERN, TOKEN, WordCache, concat_by_offsets

Ranks = Mapping[bytes, int]

_ROWS_PER_QUERY = 250_000
_DUCKDB_SETTINGS = {"threads": 1, "memory_limit": "256MB", "temp_directory": ""}

# Each token row spans bytes [place, stop) of its word and stores the next token's id. A pair's
# rank, start (place) and split point (middle) are bit-packed into one integer, so min() selects
# the leftmost lowest-rank pair. The merged token reuses the row of the pair's second token.
CONTRACT_WORDS = """
WITH RECURSIVE tokens(word, place, stop, token, next_token, is_final) AS (
    SELECT word, place, place + 1, token, next_token, false FROM letters
    UNION ALL (
        WITH least AS (
            SELECT word, min((merged::BIGINT << 42) + (place::BIGINT << 21) + stop) AS pair
            FROM tokens JOIN merges ON first = token AND second = next_token
            WHERE NOT is_final GROUP BY word
        ), chosen AS (
            SELECT word, (pair >> 42)::INT AS merged,
                   ((pair >> 21) & 2097151)::INT AS pair_place, (pair & 2097151)::INT AS middle
            FROM least
        )
        SELECT word, if(place = middle, pair_place, place), stop, if(place = middle, merged, token),
               if(stop = pair_place, merged, next_token), merged IS NULL
        FROM tokens LEFT JOIN chosen USING (word)
        WHERE NOT is_final AND place IS DISTINCT FROM pair_place
    )
)
SELECT word, token FROM tokens WHERE is_final ORDER BY word, place
"""

JOIN_TOKENS = """
SELECT unhex(string_agg(coalesce(hex, error('unknown token id ' || token)), '' ORDER BY place))
FROM ids LEFT JOIN vocabulary USING (token)
GROUP BY part ORDER BY part
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Load ranks from a ``.tiktoken`` file. They ship with tasks, so executors need no copy."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


@cache
def split_pattern() -> str:
    """Expand the letter, digit and whitespace classes in ``SPLIT_PATTERN`` to tiktoken's ranges.

    Regex libraries support different Unicode versions, so one that recognizes a newer letter would
    otherwise split the text differently.
    """
    class_ranges = {
        name: _get_code_point_ranges(name) for name in (r"\p{L}", r"\p{N}", r"\s")
    }

    def expand_class(match: re.Match) -> str:
        class_expr = match[0].replace(r"\S", r"\s")
        ranges = "".join(
            class_ranges[name] for name in class_ranges if name in class_expr
        )
        return f"[{ranges}]" if match[0] in class_ranges else f"[^{ranges}]"

    return re.sub(r"\[\^.*?\]|\\p\{.\}|\\[sS]", expand_class, SPLIT_PATTERN)


def encode_text(ranks: Ranks, text: Column | str) -> Column:
    """Encode text as packed little-endian uint32 token ids. Null text yields no ids."""
    return _apply_codec(ranks, BpeCodec.encode, "binary", to_utf8_bytes(text))


def decoded(ranks: Ranks, ids: Column | str) -> Column:
    """Decode packed token ids to bytes. Null yields empty bytes; an unknown id raises an error."""
    return _apply_codec(ranks, BpeCodec.decode, "binary", F.coalesce(ids, F.lit(b"")))


def round_trip(ranks: Ranks, text: Column | str) -> Column:
    """Encode and decode text in one worker, returning a struct of ``ids`` and ``decoded`` bytes."""

    def encode_and_decode(codec: BpeCodec, texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    return _apply_codec(
        ranks,
        encode_and_decode,
        "struct<ids: binary, decoded: binary>",
        to_utf8_bytes(text),
    )


class BpeCodec:
    """A BPE codec that keeps its vocabulary and merge table in an in-process DuckDB database."""

    def __init__(self, ranks: Ranks, pattern: str) -> None:
        self._tokens = pa.array(ranks.keys(), pa.binary())
        self._ids = np.fromiter(ranks.values(), np.int32)
        self._sizes = np.bincount(self._ids, list(map(len, ranks))).astype(np.int32)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pattern = re.compile(pattern)
        self._cache = WordCache(self._encode_new)
        self._database = duckdb.connect(config=_DUCKDB_SETTINGS)
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        first, second, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._create("merges", first=first, second=second, merged=merged)
        self._create(
            "vocabulary", token=self._ids, hex=[token.hex() for token in ranks]
        )

    def close(self) -> None:
        """Close the database connection and release the cache."""
        self._database.close()
        del self._cache

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return self._cache.encode(texts)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each value's packed token ids to bytes. Long values are decoded in parts."""
        data, offsets = flatten_binary(packed_ids)
        if (offsets % TOKEN.itemsize).any():
            raise ValueError(f"packed ids take {TOKEN.itemsize} bytes each")
        ids = data.view(TOKEN).astype(np.int32)
        offsets = offsets // TOKEN.itemsize
        part_offsets = np.union1d(offsets, np.arange(0, len(ids), _ROWS_PER_QUERY))
        parts = []
        for start, end in iter_chunk_bounds(part_offsets, _ROWS_PER_QUERY):
            chunk_ids = ids[part_offsets[start] : part_offsets[end]]
            part_idx, positions = _group_indices(np.diff(part_offsets[start : end + 1]))
            result = self._query(
                JOIN_TOKENS, "ids", part=part_idx, place=positions, token=chunk_ids
            )
            parts += result[0].cast(pa.binary()).chunks
        return concat_by_offsets(
            pa.chunked_array(parts, pa.binary()), np.searchsorted(part_offsets, offsets)
        )

    def _encode_new(self, segments: pa.Array) -> pa.Array:
        """Pre-tokenize text segments with the split pattern and encode each distinct word once."""
        texts = (segment.decode(errors="replace") for segment in segments.to_pylist())
        matches = pa.array(map(self._pattern.findall, texts), pa.list_(pa.binary()))
        words = matches.flatten().dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return concat_by_offsets(ids, matches.offsets.to_numpy())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Look up in-vocabulary words directly, as tiktoken does, and BPE-merge the rest."""
        vocab_idx = pc.index_in(words, self._tokens).fill_null(-1).to_numpy()
        is_long = pc.binary_length(words).to_numpy() > WINDOW_BYTES
        categories = np.where(vocab_idx >= 0, 0, 1 + is_long)
        vocab_ids = self._ids[vocab_idx[categories == 0]]
        short_ids, short_counts = self._contract(words.filter(categories == 1))
        long_ids = encode_in_windows(
            words.filter(categories == 2).to_pylist(), self._windows
        )
        counts = np.concatenate(
            [np.ones(len(vocab_ids), int), short_counts, *([len(x)] for x in long_ids)]
        )
        ids = to_binary_array(
            np.concatenate([vocab_ids, short_ids, *long_ids]).astype(TOKEN),
            sizes_to_offsets(counts),
        )
        return ids.take(np.argsort(np.argsort(categories, kind="stable")))

    def _windows(self, windows: list[bytes]) -> Iterator[Encoding]:
        ids, counts = self._contract(pa.array(windows, pa.binary()))
        for start, end in pairwise(sizes_to_offsets(counts)):
            yield ids[start:end].tolist(), self._sizes[ids[start:end]].tolist()

    def _contract(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Run the recursive merge query and return all token ids and the token count per word."""
        data, offsets = flatten_binary(words)
        ids = [np.empty(0, np.int32)]
        counts = np.zeros(len(words), int)
        for start, end in iter_chunk_bounds(offsets, _ROWS_PER_QUERY):
            word_idx, positions = _group_indices(np.diff(offsets[start : end + 1]))
            byte_ids = self._byte_ids[data[offsets[start] : offsets[end]]]
            next_ids = np.roll(np.where(positions > 0, byte_ids, -1), -1)
            columns = {
                "word": word_idx,
                "place": positions,
                "token": byte_ids,
                "next_token": next_ids,
            }
            merged = self._query(CONTRACT_WORDS, "letters", **columns)
            counts[start:end] = np.bincount(merged["word"].to_numpy())
            ids.append(merged["token"].to_numpy())
        return np.concatenate(ids), counts

    def _create(self, table: str, **columns: object) -> None:
        self._database.register("given", pa.table(columns))
        self._database.execute(f"CREATE TABLE {table} AS FROM given")

    def _query(self, query: str, table: str, **columns: np.ndarray) -> pa.Table:
        self._database.register(table, pa.table(columns))
        return pa.table(self._database.sql(query))


def _apply_codec(
    ranks: Ranks,
    func: Callable[[BpeCodec, pa.Array], pa.Array],
    return_type: str,
    values: Column,
) -> Column:
    pattern = split_pattern()

    def process_batches(batches: Batches) -> Iterator[pa.Array]:
        if (first_batch := next(batches := iter(batches), None)) is None:
            return
        with closing(BpeCodec(ranks, pattern)) as codec:
            yield func(codec, first_batch["text"])
            for batch in batches:
                yield func(codec, batch["text"])

    return apply_text_udf(process_batches, return_type, values)


def _group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and position within its group, given the group sizes."""
    groups = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return groups, concat_ranges(0, sizes).astype(np.int32)


def _get_code_point_ranges(character_class: str) -> str:
    """Find a class's code point ranges by probing a tokenizer that matches only that class."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    tokenizer = tiktoken.Encoding(
        "sieve", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    matched = tokenizer.decode(tokenizer.encode_ordinary(all_chars))
    runs = run_offsets(
        np.frombuffer(matched.encode("utf-32-le"), "<u4") - np.arange(len(matched))
    )
    return "".join(
        f"{matched[start]}-{matched[end - 1]}" for start, end in pairwise(runs)
    )
