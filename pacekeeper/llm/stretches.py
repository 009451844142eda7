"""Prefilter texts to the passages that may occur in another text, without comparing bytes.

Equal windows have equal minimizers, so a window whose minimizer is in no other text can't be a
duplicate. Minimizers are shuffled as keys, without their text. Shared keys are then routed back to
each text's ``home`` shard, to which the text is shuffled once. Hash collisions only cause false
positives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.llm.arrays import (
    flatten_binary,
    concat_ranges,
    run_offsets,
    gather_substrings,
)
from pacekeeper.llm.segments import iter_minimizer_runs
from pacekeeper.llm.shards import Tables, repartition_by_shard, map_shards
from pacekeeper.llm.storage import Store, scratch_space
from pacekeeper.llm.texts import Batches, map_text_batches

# About five or six words. Shorter phrases match by chance more often as the corpus grows.
PREFILTER_MINIMIZER_BYTES = 32

_KEY = np.dtype({"names": ["key", "home", "is_shared"], "formats": ["i4", "i4", "?"]})
_SHARED_KEYS_SCHEMA = "home int, keys array<int>"
_PASSAGES_SCHEMA = "doc_id long, text_key int, start int, text binary"


def find_candidate_passages(
    texts: DataFrame, window: int, shards: int, store: Store
) -> DataFrame:
    """Materialize passages covering every occurrence of any ``window`` bytes shared by two texts.

    Both input and output have ``doc_id``, ``text_key`` and binary ``text`` columns. The output
    also has ``start``, the passage's offset in the full text.
    """
    anchor = min(PREFILTER_MINIMIZER_BYTES, 2 * window // 3)
    texts = texts.withColumn(
        "home", F.pmod(F.hash("doc_id", "text_key"), F.lit(shards))
    )
    # Key routing depends on neighbouring rows, so sort to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text_key")
    emit_keys = partial(_emit_minimizer_keys, window, anchor, shards)
    with scratch_space(texts.sparkSession) as store_temp:
        keys = store_temp(
            map_shards(
                sorted_texts,
                emit_keys,
                _KEY,
                shards,
                _group_shared_keys_by_partition,
                _SHARED_KEYS_SCHEMA,
            )
        )
        combined = texts.unionByName(keys, allowMissingColumns=True)
        keys_first = repartition_by_shard(
            combined, "home", shards
        ).sortWithinPartitions("home", "doc_id")
        return store(
            map_text_batches(
                keys_first,
                partial(_extract_partition_passages, window, anchor),
                _PASSAGES_SCHEMA,
            )
        )


def _emit_minimizer_keys(
    window: int, anchor: int, shards: int, batches: Batches
) -> Tables:
    """Yield each text's minimizer keys with their destination shards.

    Two occurrences are enough for a shard to detect a shared key. Further occurrences in the same
    chunk go directly to their home shard, so common phrases don't cause skew.
    """
    for batch in batches:
        offsets = flatten_binary(batch["text"])[1]
        homes = batch["home"].to_numpy()
        for starts, _, keys in iter_minimizer_runs(batch, window, anchor):
            order = np.argsort(keys)
            keys = keys[order]
            row_indices = np.searchsorted(offsets, starts, "right")[order] - 1
            is_new = np.ones(len(keys), bool)
            is_new[1:] = (keys[1:] != keys[:-1]) | (row_indices[1:] != row_indices[:-1])
            keys = keys[is_new]
            home = homes[row_indices[is_new]]
            is_shared = concat_ranges(0, np.diff(run_offsets(keys))) >= 2
            shard = np.where(is_shared, home, keys.astype(np.uint32) % shards)
            yield pa.table(
                [_truncate_keys(keys), home, is_shared, shard], [*_KEY.names, "shard"]
            )


def _group_shared_keys_by_partition(arrivals: Tables) -> Batches:
    """Find a shard's keys that occur in multiple texts and collect them into a list per home."""
    table = pa.concat_tables(arrivals)
    keys = np.sort(table["key"].to_numpy())
    is_duplicate = pc.is_in(table["key"], pa.array(keys[1:][keys[1:] == keys[:-1]]))
    shared = table.filter(pc.or_(is_duplicate, table["is_shared"]))
    shared = shared.take(pc.sort_indices(shared["home"]))
    homes = shared["home"].to_numpy()
    offsets = run_offsets(homes)
    key_lists = pa.ListArray.from_arrays(offsets, shared["key"].combine_chunks())
    yield pa.record_batch({"home": homes[offsets[:-1]], "keys": key_lists})


def _extract_partition_passages(window: int, anchor: int, batches: Batches) -> Batches:
    """Yield the passages of each home shard in turn. Its key rows must precede its text rows."""
    current_home, key_arrays = None, []
    for batch in batches:
        homes = batch["home"].to_numpy()
        for start, end in pairwise(run_offsets(homes).tolist()):
            if homes[start] != current_home:
                current_home, key_arrays = homes[start], []
            group = batch[start:end]
            if num_key_rows := group["text"].null_count:
                key_arrays.append(pc.unique(group["keys"].flatten()))
            if key_arrays and num_key_rows < len(group):
                yield from _extract_passages(
                    group[num_key_rows:], window, anchor, pa.concat_arrays(key_arrays)
                )


def _extract_passages(
    batch: pa.RecordBatch, window: int, anchor: int, shared_keys: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Extract the windows whose keys are in ``shared_keys``, merging those that overlap."""
    data, offsets = flatten_binary(batch["text"])
    for starts, ends, keys in iter_minimizer_runs(batch, window, anchor):
        is_shared = pc.is_in(_truncate_keys(keys), shared_keys).to_numpy(
            zero_copy_only=False
        )
        starts, ends = starts[is_shared], ends[is_shared]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = starts[1:] >= ends[:-1]
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        passages = batch.select(["doc_id", "text_key"]).take(row_indices)
        passages = passages.append_column(
            "start", pa.array(starts - offsets[row_indices], pa.int32())
        )
        yield passages.append_column(
            "text", gather_substrings(data, starts, ends - starts)
        )


def _truncate_keys(keys: np.ndarray) -> np.ndarray:
    """Return the upper 32 bits of each key for shuffling. The lower 32 only select the shard."""
    return (keys >> np.uint64(32)).astype(np.int32)
