"""Pass text to Python workers as UTF-8 bytes, in batches of a few megabytes."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.llm.arrays import flatten_binary, iter_chunk_bounds

Batches = Iterable[pa.RecordBatch]

# Spark sizes batches for transfer, but intermediate arrays are many times larger than their text.
TEXT_BATCH_BYTES = 3 << 20

# The base for packing two text positions into one long. In base 2 ** 32, positions that increase
# together would all get the same Java hash code, so building a set would take quadratic time.
POSITION_BASE = 3_000_000_019

_WORD_ALIGNED_CHUNK = re.compile(rb".{1,1000000}\S*", re.DOTALL)


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def count_words(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"\S+"))).cast("long")


def pack_positions(first: str, second: str) -> Column:
    """Pack two positions into one long. Unpack it with ``divmod`` by ``POSITION_BASE``."""
    return F.col(first) * POSITION_BASE + F.col(second)


def split_batches(
    batches: Batches, target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each has about ``target_bytes`` in its ``text`` column."""
    for batch in batches:
        for start, end in iter_chunk_bounds(
            flatten_binary(batch["text"])[1], target_bytes
        ):
            yield batch.slice(start, end - start)


def apply_text_udf(
    func: Callable[[Batches], Iterator[pa.Array]],
    return_type: str,
    text: Column,
    **extra_columns: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF to the binary ``text`` and any extra columns.

    ``func`` is called once per partition with small batches, and must yield one value per row.
    """

    @F.arrow_udf(return_type)
    def text_udf(struct_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            split_batches(map(pa.RecordBatch.from_struct_array, struct_arrays))
        )
        _release_memory()

    columns = {"text": text, **extra_columns}
    return text_udf(F.struct(*(column.alias(name) for name, column in columns.items())))


def map_text_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` and then release memory, since text processing has high peak usage."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def words(text: bytes) -> Iterator[bytes]:
    """Lazily split text on ASCII whitespace, lowercasing ASCII letters."""
    return chain.from_iterable(
        match[0].lower().split() for match in _WORD_ALIGNED_CHUNK.finditer(text)
    )


def _release_memory() -> None:
    """Release unused memory from both allocators.

    Workers are reused, so memory retained by one allocator would add to the other's next peak.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
