"""Partition sizing that keeps per-task memory bounded regardless of table size."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from pacekeeper.cluster.joins import estimated_bytes
from pacekeeper.cluster.resources import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from pacekeeper.cluster.scratch import materialized

# In a hash table or a sort, log data takes at least ten times its on-disk size.
TASK_BYTES = 16 << 20

# Shuffle data exceeds its on-disk input. AQE coalesces small partitions but won't split large ones.
PARTITIONS_PER_TASK = 8
MAX_PARTITIONS = 1 << 15

_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_FIRST_WIDTH_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Spark's estimate for a table of unknown size, such as a JDBC source, exceeds this value.
_UNKNOWN_BYTES = 1 << 55


def repartition_by_key(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count to ``size`` bytes of input files.

    Assumes few rows per key. Unlike ``small_tasks``, this applies whenever the plan is executed.
    """
    num_partitions = size * PARTITIONS_PER_TASK // TASK_BYTES
    spark = rows.sparkSession
    is_large = num_partitions > min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return (
        rows.repartition(num_partitions, *keys) if is_large else rows.repartition(*keys)
    )


def materialize_in_small_tasks(agg_df: DataFrame) -> DataFrame:
    """Materialize an aggregate under ``small_tasks`` if any of its source tables is large.

    If the session's parallelism already keeps tasks within ``TASK_BYTES``, this is a no-op.
    """
    spark = agg_df.sparkSession
    # A join's size estimate is the product of its inputs, so use only the plan's leaf relations.
    leaves = agg_df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    max_size = max((size for size in leaf_sizes if size < _UNKNOWN_BYTES), default=0)
    if max_size <= TASK_BYTES * min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return agg_df
    with small_tasks(agg_df, max_size):
        return materialized(agg_df)


@contextmanager
def small_tasks(table: DataFrame, size: int | None = None) -> Iterator[None]:
    """Limit each task in the block to about ``TASK_BYTES`` of ``table`` and its shuffle data.

    Use this for steps that hold most of their rows in memory, such as grouping hits by session.
    Session settings are overridden until the block exits, unless they are already stricter.
    ``size``, in bytes, overrides Spark's size estimate for the table.
    """
    spark = table.sparkSession
    size = size or estimated_bytes(table)
    conf = spark.conf
    as_bytes = spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes
    overrides = {
        name: TASK_BYTES
        for name in _SIZE_SETTINGS
        if as_bytes(conf.get(name)) > TASK_BYTES
    }
    num_partitions = min(size * PARTITIONS_PER_TASK // TASK_BYTES, MAX_PARTITIONS)
    current_partitions = int(
        conf.get(_FIRST_WIDTH_SETTING, None) or conf.get(SHUFFLE_PARTITIONS_KEY)
    )
    if size < _UNKNOWN_BYTES and num_partitions > current_partitions:
        overrides[_FIRST_WIDTH_SETTING] = num_partitions
    original_conf = conf.getAll
    for name, value in overrides.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            if name in original_conf:
                conf.set(name, original_conf[name])
            else:
                conf.unset(name)
