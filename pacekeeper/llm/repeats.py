"""Remove byte spans that also occur in an earlier document, using a sharded suffix array.

Suffixes that share their first ``min_bytes`` bytes have the same minimizer, so the data can be
sharded by minimizer and each shard sorted independently without missing a match. Suffixes are
shuffled as segments, with one shuffle per pass. In a suffix array, equal prefixes are adjacent, and
all but those with the smallest id are duplicates. Hot segments are deduplicated before and after
the shuffle, so a passage uses little memory in its shard however often it occurs. Segments are
extracted only from candidate passages that a text may share with another.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.resources import get_shuffle_partitions
from pacekeeper.llm.arrays import (
    to_binary_array,
    flatten_binary,
    mix64,
    sizes_to_offsets,
    iter_chunk_bounds,
    concat_ranges,
    run_offsets,
)
from pacekeeper.llm.segments import (
    MINIMIZER_BYTES,
    split_into_segments,
    deduplicate_hot_segments,
    segments_per_byte,
)
from pacekeeper.llm.shards import Tables, map_shards
from pacekeeper.llm.storage import MIN_TASK_BYTES, scratch_space, stored
from pacekeeper.llm.stretches import find_candidate_passages
from pacekeeper.llm.suffix_sort import MAX_DEPTH, sort_suffixes
from pacekeeper.llm.texts import (
    POSITION_BASE,
    Batches,
    apply_text_udf,
    pack_positions,
    to_utf8_bytes,
)

MIN_BYTES = 50

# Segments overlap and total about four times the size of the text. Shards are processed in
# multiple passes so that only one pass is on disk at a time.
PASSES = 3
SHARD_SEGMENTS = 250_000

# Hot keys are detected from a sample. Sampling errors can cause skew but never change the result.
SAMPLED_DOCUMENTS = 0.05
SAMPLED_PER_SHARD = 64

_SUFFIXES_AT_ONCE = 100_000
_SEGMENT = np.dtype(
    {
        "names": ["key", "doc_id", "text_key", "start", "reach", "text"],
        "formats": ["u4", "i8", "i4", "i4", "i4", "u2"],
    }
)
_SPANS = "doc_id long, text_key int, start int, end int"
_OUTCOME = "struct<kept: binary, removed: array<struct<start: int, end: int>>>"


class _ShardingPlan(NamedTuple):
    """How windows of ``min_bytes`` are partitioned into passes and into shards within a pass.

    ``crowded`` holds the sorted hot keys. ``narrows`` enables prefiltering the texts to candidate
    passages, which is skipped when the input is too small to justify two extra jobs.
    """

    min_bytes: int
    passes: int
    shards: int
    shard_segments: int
    crowded: np.ndarray
    narrows: bool = False


def find_duplicate_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    passes: int = PASSES,
    shard_segments: int = SHARD_SEGMENTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal ``removed`` byte spans and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs in a document with
    a smaller id. Duplicates within one id are kept, so rows that share an id don't affect each
    other. Null text is treated as empty. A row with a null id is left intact and does not affect
    other rows. Other columns are ignored, and empty input produces empty output.
    """
    rows = documents.select("doc_id", "text")
    spans = _compute_removal_spans(rows, min_bytes, passes, shard_segments)
    return _remove_spans(rows, spans, whole_characters=False).select(
        "row.doc_id",
        F.octet_length(to_utf8_bytes("row.text")).cast("long").alias("n_bytes"),
        "outcome.removed",
        "outcome.kept",
    )


def remove_duplicate_spans(
    documents: DataFrame, min_bytes: int = MIN_BYTES, passes: int = PASSES
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from ``text``, preserving all columns.

    Partially covered characters are removed entirely, so texts stay valid UTF-8. Documents reduced
    to whitespace are dropped. Those without duplicates, including null or empty ones, are unchanged.
    """
    spans = _compute_removal_spans(documents, min_bytes, passes, SHARD_SEGMENTS)
    is_unchanged = F.size("outcome.removed") == 0
    kept_text = F.col("outcome.kept").cast("string")
    text = F.when(is_unchanged, F.col("row.text")).otherwise(kept_text)
    output_rows = F.when(
        is_unchanged | kept_text.rlike(r"\S"),
        F.array(F.col("row").withField("text", text)),
    )
    # Use inline because a filter would be pushed down and evaluate the span removal UDF twice.
    return _remove_spans(documents, spans, whole_characters=True).select(
        F.inline(output_rows)
    )


def _with_text_key(documents: DataFrame) -> DataFrame:
    """Wrap each row in a struct and add a key that distinguishes texts with the same id."""
    return documents.select(
        F.col("doc_id").cast("long"),
        F.hash("text").alias("text_key"),
        F.struct("*").alias("row"),
    )


def _compute_removal_spans(
    documents: DataFrame, min_bytes: int, passes: int, shard_segments: int
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the bytes to remove."""
    if not MINIMIZER_BYTES <= min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must be from {MINIMIZER_BYTES} to {MAX_DEPTH}")
    texts = (
        _with_text_key(documents)
        .filter(F.col("doc_id").isNotNull())
        .select("doc_id", "text_key", to_utf8_bytes("row.text").alias("text"))
    )
    plan = _plan(texts, min_bytes, passes, shard_segments)
    reducer = partial(_search_shard, plan)
    mappers = (
        partial(_emit_pass_segments, plan, pass_index)
        for pass_index in range(plan.passes)
    )
    with scratch_space(texts.sparkSession) as store:
        if plan.narrows:
            rows = find_candidate_passages(texts, min_bytes, plan.shards, store)
        else:
            # Map-side deduplication depends on row order, so sort to keep retries deterministic.
            rows = texts.sortWithinPartitions("doc_id", "text_key")
        pass_spans = (
            map_shards(rows, mapper, _SEGMENT, plan.shards, reducer, _SPANS)
            for mapper in mappers
        )
        return reduce(DataFrame.union, map(stored, pass_spans))


def _plan(
    texts: DataFrame, min_bytes: int, passes: int, shard_segments: int
) -> _ShardingPlan:
    """Choose the shard count and find hot keys that would fill half a shard, up to two per shard."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_segments = total_bytes * segments_per_byte(min_bytes)
    num_shards = max(
        math.ceil(num_segments / passes / shard_segments),
        get_shuffle_partitions(texts.sparkSession),
    )
    sample_rate = (
        SAMPLED_PER_SHARD * num_shards * passes / (num_segments * SAMPLED_DOCUMENTS)
    )
    hot_key_counts = (
        texts.sample(SAMPLED_DOCUMENTS, seed=0)
        .mapInArrow(partial(_sample_keys, min_bytes, sample_rate), "key long")
        .groupBy("key")
        .count()
        .filter(F.col("count") > SAMPLED_PER_SHARD / 2)
        .orderBy(F.desc("count"), "key")
        .limit(2 * num_shards * passes)
    )
    hot_keys = np.sort(hot_key_counts.toArrow()["key"].to_numpy().view(np.uint64))
    return _ShardingPlan(
        min_bytes,
        passes,
        num_shards,
        shard_segments,
        hot_keys,
        narrows=total_bytes > MIN_TASK_BYTES,
    )


def _sample_keys(
    min_bytes: int, chance: float, batches: Batches
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(0)
    for batch in batches:
        for segments in split_into_segments(
            batch, min_bytes, crowded=np.empty(0, np.uint64)
        ):
            keys = (
                deduplicate_hot_segments(segments)[0]["key"].to_numpy().view(np.int64)
            )
            yield pa.record_batch({"key": keys[rng.random(len(keys)) < chance]})


def _emit_pass_segments(plan: _ShardingPlan, turn: int, batches: Batches) -> Tables:
    """Yield the segments of pass ``turn`` with their shard assignments.

    Known duplicates become spans without text. They need no matching and are sharded by document.
    """
    for batch in batches:
        for segments in split_into_segments(
            batch, plan.min_bytes, plan.crowded, turn, plan.passes
        ):
            retained, duplicates = deduplicate_hot_segments(segments)
            rows = pa.concat_tables([retained, _merge_duplicate_runs(duplicates)])
            # The high 32 bits of a key select the shard; the low 32 suffice for sorting within it.
            low_bits, high_bits = (
                rows["key"].to_numpy().view(np.uint32).reshape(-1, 2).T
            )
            rows = rows.set_column(0, "key", pa.array(low_bits))
            yield rows.append_column("shard", pa.array(high_bits % plan.shards))


def _merge_duplicate_runs(duplicates: pa.Table) -> pa.Table:
    """Merge each run of overlapping duplicates, given in text order, into one row without text."""
    starts = duplicates["start"].to_numpy()
    ends = starts + _segment_extents(duplicates).to_numpy()
    is_boundary = np.ones(len(duplicates) + 1, bool)
    is_boundary[1:-1] = (
        (starts[1:] > ends[:-1]) | (starts[1:] <= starts[:-1]) | (ends[1:] < ends[:-1])
    )
    for name in ("doc_id", "text_key"):
        is_boundary[run_offsets(duplicates[name].to_numpy())] = True
    merged = duplicates.drop_columns(["reach", "text"]).filter(is_boundary[:-1])
    merged = merged.set_column(
        0, "key", [mix64(merged["doc_id"].to_numpy().view(np.uint64))]
    )
    merged = merged.append_column(
        "reach", pa.array(ends[is_boundary[1:]] - starts[is_boundary[:-1]])
    )
    return merged.append_column("text", pa.repeat(b"", len(merged)))


def _search_shard(plan: _ShardingPlan, arrivals: Tables) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate spans, using memory bounded by its number of distinct segments."""
    buffer, pending_rows = [], 0
    for segments in arrivals:
        buffer.append(segments)
        pending_rows += len(segments)
        if pending_rows > 1.5 * plan.shard_segments:
            yield from _compact_buffer(buffer)
            pending_rows = 0
    if buffer:
        yield from _compact_buffer(buffer)
        for segments in _iter_shared_key_segments(buffer[0], plan.min_bytes):
            yield from _find_suffix_array_duplicates(segments, plan.min_bytes)


def _compact_buffer(buffer: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Compact ``buffer`` in place, deduplicating hot segments, and yield known duplicate spans."""
    rows = pa.concat_tables(buffer).combine_chunks()
    buffer.clear()
    has_text = pc.binary_length(rows["text"]).to_numpy() > 0
    known_duplicates = rows.filter(~has_text)
    rows = rows.filter(has_text)
    retained, new_duplicates = deduplicate_hot_segments(rows)
    buffer.append(retained)
    for duplicates in (known_duplicates, new_duplicates):
        starts = duplicates["start"]
        yield from _to_span_batches(
            duplicates, starts, pc.add(starts, _segment_extents(duplicates))
        )


def _iter_shared_key_segments(segments: pa.Table, min_bytes: int) -> Iterator[pa.Table]:
    """Yield segments whose key occurs in multiple documents, in chunks that never split a key."""
    if not len(segments):
        return
    order = np.argsort(segments["key"].to_numpy())
    offsets = run_offsets(segments["key"].to_numpy()[order])
    doc_ids = segments["doc_id"].to_numpy()[order]
    is_shared = np.minimum.reduceat(doc_ids, offsets[:-1]) < np.maximum.reduceat(
        doc_ids, offsets[:-1]
    )
    segments = segments.take(order[np.repeat(is_shared, np.diff(offsets))])
    offsets = sizes_to_offsets(np.diff(offsets)[is_shared])
    suffix_offsets = sizes_to_offsets(
        pc.binary_length(segments["text"]).to_numpy() - min_bytes + 1
    )
    for first, last in iter_chunk_bounds(suffix_offsets[offsets], _SUFFIXES_AT_ONCE):
        yield segments[offsets[first] : offsets[last]]


def _find_suffix_array_duplicates(
    segments: pa.Table, min_bytes: int
) -> list[pa.RecordBatch]:
    """Build the segments' suffix array and extract duplicate spans from runs of equal prefixes."""
    data, offsets = flatten_binary(segments["text"])
    counts = np.diff(offsets) - min_bytes + 1
    starts = concat_ranges(offsets[:-1], counts)
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    buckets = np.unique(segments["key"].to_numpy(), return_inverse=True)[1]
    order, runs = sort_suffixes(data, starts, buckets[segment_ids], min_bytes)
    doc_ids = segments["doc_id"].to_numpy()[segment_ids[order]]
    duplicates = np.sort(
        order[
            doc_ids > np.repeat(np.minimum.reduceat(doc_ids, runs[:-1]), np.diff(runs))
        ]
    )
    span_offsets = run_offsets(starts[duplicates] - np.arange(len(duplicates)))
    first_suffixes = duplicates[span_offsets[:-1]]
    rows = segments.drop_columns("text").take(segment_ids[first_suffixes])
    span_starts = (
        rows["start"].to_numpy()
        + starts[first_suffixes]
        - offsets[segment_ids[first_suffixes]]
    )
    span_ends = (
        span_starts + rows["reach"].to_numpy() + np.diff(span_offsets) + min_bytes - 1
    )
    return _to_span_batches(
        rows, pa.array(span_starts, pa.int32()), pa.array(span_ends, pa.int32())
    )


def _segment_extents(segments: pa.Table) -> pa.ChunkedArray:
    return pc.add(segments["reach"], pc.binary_length(segments["text"]))


def _to_span_batches(
    rows: pa.Table, starts: pa.Array, ends: pa.Array
) -> list[pa.RecordBatch]:
    doc_keys = rows.select(["doc_id", "text_key"])
    return (
        doc_keys.append_column("start", starts).append_column("end", ends).to_batches()
    )


def _remove_spans(
    documents: DataFrame, spans: DataFrame, whole_characters: bool
) -> DataFrame:
    """Return each ``row`` with the ``outcome`` of removing its spans from its text."""
    join_keys = ["doc_id", "text_key"]
    spans_by_doc = spans.groupBy(*join_keys).agg(
        F.collect_set(pack_positions("start", "end")).alias("spans")
    )
    row_spans = F.coalesce("spans", F.array().cast("array<long>"))
    remove_fn = partial(_remove_spans_from_batches, whole_characters)
    outcome = apply_text_udf(
        remove_fn, _OUTCOME, to_utf8_bytes("row.text"), spans=row_spans
    )
    return (
        _with_text_key(documents)
        .join(spans_by_doc, join_keys, "left")
        .select("row", outcome.alias("outcome"))
    )


def _remove_spans_from_batches(
    whole_characters: bool, batches: Batches
) -> Iterator[pa.Array]:
    for batch in batches:
        data, offsets = flatten_binary(batch["text"])
        rows = np.repeat(np.arange(len(batch)), batch["spans"].value_lengths())
        starts, ends = offsets[rows] + np.divmod(
            batch["spans"].flatten().to_numpy(), POSITION_BASE
        )
        if whole_characters:
            starts = _align_to_char_boundaries(data, starts, offsets[rows], step=-1)
            ends = _align_to_char_boundaries(data, ends, offsets[rows + 1], step=1)
        rows, starts, ends = _merge_spans(rows, starts, ends)
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        kept = to_binary_array(
            data[keep_mask], offsets - sizes_to_offsets(ends - starts)[span_offsets]
        )
        spans = [
            pa.array(positions - offsets[rows], pa.int32())
            for positions in (starts, ends)
        ]
        removed = pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays(spans, ["start", "end"])
        )
        yield pa.StructArray.from_arrays([kept, removed], ["kept", "removed"])


def _align_to_char_boundaries(
    data: np.ndarray, positions: np.ndarray, limits: np.ndarray, step: int
) -> np.ndarray:
    """Move each position to a UTF-8 character boundary, skipping up to three continuation bytes."""
    for _ in range(3):
        positions = positions + step * (
            (data.take(positions, mode="clip") >> 6 == 2) & (positions != limits)
        )
    return positions


def _merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row."""
    order = np.argsort(starts)
    rows = rows[order]
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    return rows[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]
