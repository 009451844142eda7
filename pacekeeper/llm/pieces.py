"""Tokenize documents and split long ones into chunks that fit in a training sequence."""

import json
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pacekeeper.llm.arrays import (
    to_binary_array,
    flatten_binary,
    sizes_to_offsets,
    concat_ranges,
)
from pacekeeper.llm.texts import Batches, map_text_batches, split_batches, to_utf8_bytes
from pacekeeper.llm.word_cache import TOKEN, WordCache, find_safe_boundaries

SEQUENCE_TOKENS = 2048

_WORDS_PER_CALL = 256


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``piece``, ``start``, ``length`` and binary ``ids``.

    Each document is encoded as the token ids of its full ``text`` followed by ``end_id``. Special
    token strings in the text are encoded as ordinary text. Only documents longer than ``capacity``
    are split; the first chunk may be shorter and the rest are full. The tokenizer definition is
    shipped to executors in the task closure.

    Null or empty text produces only ``end_id``. Invalid UTF-8 bytes are replaced with U+FFFD. Each
    row is chunked independently, even if its id is null or duplicated. Other columns are ignored,
    and empty input produces empty output.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    chunk_fn = partial(
        _chunk_batches, definition, _is_plain_byte_level(definition), end_id, capacity
    )
    text = to_utf8_bytes(F.make_valid_utf8("text"))
    texts = documents.select(F.col("doc_id").cast("long"), text.alias("text"))
    return map_text_batches(
        texts, chunk_fn, "doc_id long, piece int, start long, length long, ids binary"
    )


def _is_plain_byte_level(definition: str) -> bool:
    """Check whether this is a plain byte-level tokenizer, which can encode words independently."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and all(token["special"] for token in config["added_tokens"])
    )


def _chunk_batches(
    definition: str, by_words: bool, end_id: int, capacity: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    encode = None
    for batch in split_batches(batches):
        encode = encode or _build_encoder(definition, by_words)
        data, offsets = flatten_binary(encode(batch["text"]))
        offsets = offsets // TOKEN.itemsize
        ids = np.insert(data.view(TOKEN), offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // capacity)
        row_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_indices = concat_ranges(0, chunk_counts)
        ends = (
            doc_lengths[row_indices]
            - (chunk_counts[row_indices] - 1 - chunk_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": to_binary_array(ids, sizes_to_offsets(lengths)),
            }
        )


def _build_encoder(definition: str, by_words: bool) -> Callable[[pa.Array], pa.Array]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    if not by_words:
        return partial(_encode_texts, tokenizer)
    # Byte-level tokens use one character per byte, so string length equals byte length.
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    token_bytes = np.fromiter(map(len, tokens), np.int64)
    return WordCache(partial(_encode_words, tokenizer, token_bytes)).encode


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    ids = [
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    offsets = sizes_to_offsets(list(map(len, ids)))
    return to_binary_array(np.fromiter(chain.from_iterable(ids), TOKEN), offsets)


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: pa.Array
) -> pa.Array:
    """Encode words in batches, concatenating only where the tokenizer is guaranteed to split."""
    data, offsets = flatten_binary(words)
    split_mask = ~find_safe_boundaries(data)[offsets]
    split_mask[::_WORDS_PER_CALL] = True
    ids = flatten_binary(
        _encode_texts(tokenizer, to_binary_array(data, offsets[split_mask]))
    )[0].view(TOKEN)
    return to_binary_array(
        ids, np.searchsorted(sizes_to_offsets(token_bytes[ids]), offsets)
    )
