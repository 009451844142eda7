"""Materialize intermediate tables for jobs with corpus-sized shuffles."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.cluster.folders import HadoopDirectory
from pacekeeper.cluster.joins import estimated_bytes, fits_broadcast
from pacekeeper.cluster.scratch import materialized, get_checkpoint_dir

Store = Callable[[DataFrame], DataFrame]

# The typical Parquet row group size, and the minimum input size that justifies a task.
ROW_GROUP_BYTES = 128 << 20
MIN_TASK_BYTES = 1 << 20

_CODEC = "spark.sql.parquet.compression.codec"
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(
    rows: DataFrame, folder: HadoopDirectory | None = None, dense: bool = False
) -> DataFrame:
    """Materialize ``rows`` in shared storage and have Spark clean up the upstream shuffle files.

    Later stages recover from the table, so the shuffle files would only occupy disk until the next
    JVM garbage collection. ``dense`` enables zstd compression, which is worthwhile for large
    tables that stay on disk across several shuffles.
    """
    conf = rows.sparkSession.conf
    overrides = {_RELEASE_SHUFFLES: "true"}
    if dense:
        overrides[_CODEC] = "zstd"
    original_conf = {name: conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            conf.set(name, value)
        return materialized(rows, folder)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def materialize_join_in_halves(
    store: Store, key: str, join: Callable[..., DataFrame], *tables: DataFrame
) -> DataFrame:
    """Materialize a ``join`` on ``key``, in two passes for large tables to halve shuffle disk use."""
    if all(map(fits_broadcast, tables)):
        return store(join(*tables))
    is_even = F.xxhash64(key) % 2 == 0
    halves = (
        [table.filter(predicate) for table in tables]
        for predicate in (is_even, ~is_even)
    )
    return DataFrame.union(*(store(join(*half)) for half in halves))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition and rewrite ``df`` as smaller files if most cores would otherwise be idle.

    Spark can't split a row group, and a task that processes text in Python takes minutes on each
    one. A table with enough files or bytes is returned without a shuffle or copy.
    """
    size_bytes = estimated_bytes(df)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    if (
        size_bytes // ROW_GROUP_BYTES >= num_tasks // 2
        or len(df.inputFiles()) >= num_tasks // 2
    ):
        return df
    return stored(df.repartition(num_tasks))


@contextmanager
def scratch_space(spark: SparkSession, dense: bool = False) -> Iterator[Store]:
    """Yield a variant of ``stored`` that writes temporary tables, which are deleted on exit."""
    with get_checkpoint_dir(spark).draft() as folder:
        table_ids = count()
        yield lambda rows: stored(rows, folder / f"table-{next(table_ids)}", dense)
