"""Row numbering, top-N selection and digests over a global sort order."""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pacekeeper.cluster.resources import get_shuffle_partitions
from pacekeeper.llm.arrays import sizes_to_offsets
from pacekeeper.llm.storage import stored
from pacekeeper.llm.texts import Batches

VALUES_PER_CHUNK = 1024

# monotonically_increasing_id() stores the row index in this many low bits, below the partition id.
_ROW_BITS = 33
_DIGESTS_AT_ONCE = 10_000


def with_global_position(rows: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add a zero-based ``position`` ordered by ``sort_cols``, breaking ties arbitrarily.

    Each task sorts one range partition, and only the partition sizes are collected. Large groups of
    tied rows are split by input partition to limit skew. ``rows`` is read twice, because range
    partitioning samples it first.
    """
    spark = rows.sparkSession
    partitioned = stored(
        rows.withColumn("position", F.spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(spark), *sort_cols, "position")
        .sortWithinPartitions(*sort_cols)
        .withColumn("position", F.monotonically_increasing_id())
    ).withColumn("_range", F.shiftright("position", _ROW_BITS))
    partition_sizes = partitioned.groupBy("_range").count().toArrow().sort_by("_range")
    partition_ids, counts = (
        np.array(column, np.int64) for column in partition_sizes.columns
    )
    gaps = pa.table(
        {
            "_range": partition_ids,
            "_gap": (partition_ids << _ROW_BITS) - sizes_to_offsets(counts)[:-1],
        }
    )
    return (
        partitioned.join(F.broadcast(spark.createDataFrame(gaps)), "_range")
        .withColumn("position", F.col("position") - F.col("_gap"))
        .drop("_range", "_gap")
    )


def top_n_condition(rows: DataFrame, keys: Sequence[Column], count: int) -> Column:
    """Build a predicate matching the first ``count`` rows by ``keys``, without sorting.

    The cutoff for the first key is found by binary search, with one exact count per iteration. Ties
    at the cutoff are broken recursively on the remaining keys. The keys must be integers and
    together identify each row uniquely.
    """
    if count <= 0:
        return F.lit(False)
    key, *remaining_keys = keys
    low, high, count_through_high = rows.agg(
        F.min(key), F.max(key), F.count("*")
    ).first()
    count_below_low = 0
    while count_through_high > count and low < high:
        mid = (low + high) // 2
        count_through_mid = rows.where(key <= mid).count()
        if count_through_mid >= count:
            high, count_through_high = mid, count_through_mid
        else:
            low, count_below_low = mid + 1, count_through_mid
    if count_through_high <= count:
        return key <= high
    tiebreak_condition = top_n_condition(
        rows.where(key == high), remaining_keys, count - count_below_low
    )
    return (key < high) | ((key == high) & tiebreak_condition)


def compute_group_digests(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ``sha256`` of each group's integer values, sorted ascending and comma-separated.

    A group's full list is never held in memory. Values are sorted and serialized in parallel
    chunks, which are then streamed through the hash function, the only sequential step.
    """
    joined_values = F.array_join(
        F.sort_array(F.collect_list(value_col)).cast("array<string>"), ","
    )
    chunks = (
        with_global_position(stored(rows.select(*keys, value_col)), *keys, value_col)
        .groupBy(*keys, F.floor(F.col("position") / VALUES_PER_CHUNK).alias("chunk"))
        .agg(joined_values.cast("binary").alias("listed"))
        .repartition(*keys)
        .sortWithinPartitions(*keys, "chunk")
    )
    output_schema = rows.select(*keys, F.lit("").alias("sha256")).schema.toNullable()
    return chunks.mapInArrow(
        partial(_hash_chunks, keys, to_arrow_type(output_schema)), output_schema
    )


def _hash_chunks(
    keys: Sequence[str], returns: pa.DataType, batches: Batches
) -> Iterator[pa.RecordBatch]:
    def compute_digest(chunks: Iterator[dict]) -> str:
        hasher = hashlib.sha256(next(chunks)["listed"])
        for chunk in chunks:
            hasher.update(b"," + chunk["listed"])
        return hasher.hexdigest()

    rows = (row for batch in batches for row in batch.to_pylist())
    groups = groupby(rows, lambda row: [row[key] for key in keys])
    digests = ((*group_key, compute_digest(chunks)) for group_key, chunks in groups)
    while digest_batch := list(islice(digests, _DIGESTS_AT_ONCE)):
        yield pa.RecordBatch.from_struct_array(pa.array(digest_batch, returns))
