"""Read input tables as streaming DataFrames."""

import math

from pyspark.sql import DataFrame, SparkSession

from pacekeeper.cluster.folders import HadoopDirectory
from pacekeeper.cluster.resources import get_shuffle_partitions
from pacekeeper.sources.growth import find_new_rows
from pacekeeper.sources.schemas import TABLES, enforce_schema, to_ddl
from pacekeeper.sources.warehouse import Source, Warehouse

# Size replayed micro-batches so that each task has enough work but a retry stays cheap.
MIN_ROWS_PER_TASK = 30_000
MAX_FILES_PER_TASK = 4


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that land in a directory, using the table's declared schema.

    Raises ``SchemaMismatch`` if the existing files don't match that schema.
    """
    if HadoopDirectory(spark, path).names():
        enforce_schema(spark.read.parquet(path), TABLES[table], table)
    return _read_file_stream(spark, path, table, files_per_batch)


def replay_as_stream(
    source: Source, table: str, folder: HadoopDirectory, num_batches: int
) -> DataFrame:
    """Replay a stored table as a stream so that a job can catch up on its new rows.

    Rows not seen by an earlier call are copied to new files in ``folder``, so this works whether
    the table was appended to or rewritten. They arrive in about ``num_batches`` micro-batches, or
    more for large inputs. An append-only directory needs no copy: use ``read_table_stream``.
    """
    spark = folder.spark
    num_tasks = get_shuffle_partitions(folder.spark)
    landing_dir = folder / "landing"
    df, increments = Warehouse.at(spark, source).table(table), landing_dir.names()
    if increments:
        landed_df = spark.read.schema(df.schema).parquet(
            *(f"{landing_dir.path}/{n}" for n in increments)
        )
        df = find_new_rows(df, landed_df)

    def write_increment(staging_dir: HadoopDirectory) -> None:
        rows_per_batch = math.ceil(df.count() / num_batches)
        rows_per_file = min(
            rows_per_batch,
            max(math.ceil(rows_per_batch / num_tasks), MIN_ROWS_PER_TASK),
        )
        df.write.option("maxRecordsPerFile", rows_per_file).mode("append").parquet(
            staging_dir.path
        )

    if df is not None:
        landing_dir.publish(f"growth-{len(increments) + 1:06d}", write_increment)
    num_files = len((landing_dir / landing_dir.names()[-1]).names())
    files_per_batch = min(
        math.ceil(num_files / num_batches), MAX_FILES_PER_TASK * num_tasks
    )
    return _read_file_stream(
        spark, f"{landing_dir.path}/growth-*", table, files_per_batch
    )


def _read_file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int
) -> DataFrame:
    reader = spark.readStream.schema(to_ddl(TABLES[table]))
    stream_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return enforce_schema(stream_df, TABLES[table], table)
