"""Partition many small rows into shards with a single shuffle, then process each shard in turn.

A table's rows for one shard are serialized into a single Spark row. This saves nothing when there
are more shards than rows in a table, but costs no more than shuffling the rows individually.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pacekeeper.cluster.resources import get_shuffle_partitions
from pacekeeper.llm.arrays import (
    to_binary_array,
    flatten_binary,
    sizes_to_offsets,
    run_offsets,
)
from pacekeeper.llm.texts import Batches, map_text_batches

Tables = Iterable[pa.Table]

# Partition limit, as a multiple of the session's shuffle partitions. Above it, shards share tasks.
MAX_WIDENING = 16

_BUNDLES = "shard int, numbers binary, texts binary"


def map_shards(
    rows: DataFrame,
    map_fn: Callable[[Batches], Tables],
    record_dtype: np.dtype,
    num_shards: int,
    reduce_fn: Callable[[Tables], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to ``rows``, shuffle its output by shard and call ``reduce_fn`` per shard.

    The mapped tables must have a ``shard`` column and the numeric columns in ``record_dtype``. A
    field named ``text`` is special: it stores the length of the binary column of that name.
    """

    def map_and_serialize(batches: Batches) -> Batches:
        return (_serialize_shards(record_dtype, table) for table in map_fn(batches))

    def deserialize_and_reduce(batches: Batches) -> Batches:
        for _, parts in groupby(
            _deserialize_shards(record_dtype, batches), itemgetter(0)
        ):
            yield from reduce_fn(map(itemgetter(1), parts))

    serialized = map_text_batches(rows, map_and_serialize, _BUNDLES)
    shuffled = repartition_by_shard(
        serialized, "shard", num_shards
    ).sortWithinPartitions("shard")
    return map_text_batches(shuffled, deserialize_and_reduce, schema)


def repartition_by_shard(rows: DataFrame, column: str, num_shards: int) -> DataFrame:
    """Give each shard id in ``column`` a partition, or spread them evenly if over the limit."""
    num_partitions = min(
        num_shards, MAX_WIDENING * get_shuffle_partitions(rows.sparkSession)
    )
    return rows.repartitionById(num_partitions, column)


def _serialize_shards(record_dtype: np.dtype, table: pa.Table) -> pa.RecordBatch:
    sort_keys = np.sort(
        table["shard"].to_numpy().astype(np.int64) << 32 | np.arange(len(table))
    )
    shards = sort_keys >> 32
    table = table.select(record_dtype.names).take(sort_keys & 0xFFFFFFFF)
    offsets = run_offsets(shards)
    records = np.empty(len(table), record_dtype)
    texts = pa.nulls(len(offsets) - 1, pa.binary())
    for name in record_dtype.names:
        if name == "text":
            data, text_offsets = flatten_binary(table[name])
            records[name], texts = np.diff(text_offsets), to_binary_array(
                data, text_offsets[offsets]
            )
        else:
            records[name] = table[name].to_numpy()
    packed = records.view(np.uint8)
    byte_offsets = offsets * record_dtype.itemsize
    if "text" not in record_dtype.names:
        packed = _transpose_bytes(packed, byte_offsets, (-1, record_dtype.itemsize))
    columns = [
        pa.array(shards[offsets[:-1]], pa.int32()),
        to_binary_array(packed, byte_offsets),
        texts,
    ]
    return pa.record_batch(columns, ["shard", "numbers", "texts"])


def _deserialize_shards(
    record_dtype: np.dtype, batches: Batches
) -> Iterator[tuple[int, pa.Table]]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, end in pairwise(run_offsets(shards).tolist()):
            packed, byte_offsets = flatten_binary(batch["numbers"][start:end])
            if "text" not in record_dtype.names:
                packed = _transpose_bytes(
                    packed, byte_offsets, (record_dtype.itemsize, -1)
                )
            records = packed.view(record_dtype)
            columns = {name: records[name].copy() for name in record_dtype.names}
            if "text" in columns:
                data = flatten_binary(batch["texts"][start:end])[0]
                columns["text"] = to_binary_array(
                    data, sizes_to_offsets(columns["text"])
                )
            yield shards[start], pa.table(columns)


def _transpose_bytes(
    data: np.ndarray, byte_offsets: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Transpose each payload's bytes, as numeric records compress better grouped by byte index."""
    result = np.empty_like(data)
    for start, end in pairwise(byte_offsets.tolist()):
        result[start:end].reshape(shape[::-1])[:] = data[start:end].reshape(shape).T
    return result
