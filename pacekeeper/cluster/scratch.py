"""Intermediate results, written to the shared checkpoint directory to survive executor loss.

Each result gets its own subdirectory, which is deleted at application exit at the latest.
"""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from pacekeeper.cluster.folders import HadoopDirectory, TemporaryHadoopDirectory
from pacekeeper.cluster.resources import is_local_mode

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> HadoopDirectory:
    """The folder named in ``spark.checkpoint.dir``, or else the context's checkpoint folder.

    Only a session that runs in a single process may have neither; it uses the temporary folder.
    """
    path = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path and not is_local_mode(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return HadoopDirectory(spark, path or tempfile.gettempdir())


def resolve_output_dir(
    spark: SparkSession, path: str | None, prefix: str
) -> HadoopDirectory:
    """Return ``path`` if given, or a new shared temp directory deleted at application exit."""
    return (
        HadoopDirectory(spark, path)
        if path
        else get_checkpoint_dir(spark).new_temporary(prefix)
    )


def materialized(rows: DataFrame, folder: HadoopDirectory | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, for reuse or for accurate size statistics.

    Spark estimates the size of a join as the product of its inputs. Materializing replaces that
    estimate with the actual size, which determines whether it can be broadcast. Long-running jobs
    should pass a ``folder`` in their own staging directory so that temp tables don't accumulate.
    """
    spark = rows.sparkSession
    folder = folder or get_checkpoint_dir(spark).new_temporary("table") / "rows"
    rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


class IterationCheckpointer:
    """Checkpoints each iteration of an algorithm, then deletes the previous checkpoint."""

    def __init__(self, spark: SparkSession) -> None:
        self._shared = get_checkpoint_dir(spark)
        self._latest: TemporaryHadoopDirectory | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration. DataFrames from earlier calls can no longer be read."""
        previous_dir, self._latest = self._latest, self._shared.new_temporary("pass")
        checkpointed = materialized(rows, self._latest / "rows")
        if previous_dir:
            previous_dir.discard()
        return checkpointed
