"""Process groups of bounded size in batches to avoid the overhead of one Python call per group."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from pacekeeper.cluster.resources import get_shuffle_partitions
from pacekeeper.llm.arrays import iter_chunk_bounds, run_offsets
from pacekeeper.llm.texts import Batches, map_text_batches


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.Table], Batches],
    schema: str,
    batch_size: int,
) -> DataFrame:
    """Group by the integer ``key`` and apply ``func`` to whole groups, about ``batch_size`` rows at a time."""

    def process_partition(batches: Batches) -> Batches:
        for groups in iter_complete_groups(batches, key, batch_size):
            yield from func(groups)

    grouped = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), key
    ).sortWithinPartitions(key)
    return map_text_batches(grouped, process_partition, schema)


def iter_complete_groups(
    batches: Batches, key: str, batch_size: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` into tables that never split a group."""
    buffer = []
    for batch in batches:
        keys = batch[key].to_numpy()
        offsets = run_offsets(keys)
        for first, last in iter_chunk_bounds(offsets, batch_size):
            if buffer and buffer[-1][key][-1].as_py() != keys[offsets[first]]:
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(batch[offsets[first] : offsets[last]])
    if buffer:
        yield pa.Table.from_batches(buffer)
