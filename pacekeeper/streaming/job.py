"""Shared support for streaming jobs: checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pacekeeper.cluster.folders import HadoopDirectory
from pacekeeper.cluster.resources import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from pacekeeper.sources.tables import AppendTable

# Without a watermark the state grows with the input, so keep it in RocksDB rather than on the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for resumable jobs that keep their tables and checkpoints in one directory.

    ``settings`` are the parameters that the saved state depends on. A directory initialized with
    different settings, such as another month, is rejected.
    """

    def __init__(self, folder: HadoopDirectory, **settings: str | int) -> None:
        self.folder = folder
        self._progress = folder.publish("_progress", HadoopDirectory.create, settings)

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        """Return the job's stream writers, configured but not started."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def start(
        self, stream_df: DataFrame, **trigger: str | bool
    ) -> list[StreamingQuery]:
        """Start the job with a trigger such as ``processingTime="5 minutes"``.

        ``STATE_STORE_CONF`` provides the queries' defaults for keys that the session hasn't set.
        """
        conf = stream_df.sparkSession.conf
        defaults = {
            **STATE_STORE_CONF,
            SHUFFLE_PARTITIONS_KEY: get_shuffle_partitions(stream_df.sparkSession),
        }
        unset_keys = [key for key in defaults if conf.get(key, None) is None]
        for key in unset_keys:
            conf.set(key, defaults[key])
        try:
            return [
                writer.trigger(**trigger).start() for writer in self.writers(stream_df)
            ]
        finally:
            for key in unset_keys:
                conf.unset(key)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def _to_files(self, name: str, stream_df: DataFrame) -> DataStreamWriter:
        """Append a stream to the Parquet table ``name`` using Spark's built-in file sink."""
        return (
            stream_df.writeStream.format("parquet")
            .option("path", f"{self.folder.path}/{name}")
            .option("checkpointLocation", f"{self._progress.path}/{name}")
        )

    def _read_files(self, name: str) -> DataFrame:
        return self.folder.spark.read.parquet(f"{self.folder.path}/{name}")

    def _to_table(
        self,
        stream_df: DataFrame,
        table: AppendTable,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        then: Callable[[str], None] | None = None,
    ) -> DataStreamWriter:
        """Apply ``transform`` to each batch, write it as one load and call ``then`` with its name.

        Spark replays an interrupted batch on restart. Writes are idempotent by load name, but an
        already written batch is still run into a noop sink, because that commits the stream's state.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            load_name = f"batch-{batch_id}"
            if load_name in table.loads():
                batch_df.write.format("noop").mode("append").save()
            else:
                table.write(load_name, transform(batch_df) if transform else batch_df)
            if then:
                then(load_name)

        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self._progress.path}/main")
            .foreachBatch(write_batch)
        )


def emit_first_occurrences(
    stream_df: DataFrame, keys: list[str], **conditions: Column
) -> DataFrame:
    """Emit a key in each batch where one of ``conditions`` is true for it for the first time.

    The output has one boolean column per condition. This is ``dropDuplicates`` written as an
    aggregation, so that duplicates of a hot key are combined map-side before the shuffle. The state
    holds the timestamps of the first and last batch in which each condition was true.
    """
    current_batch_ts = F.current_timestamp()

    def is_first_occurrence(condition: Column) -> Column:
        matched_ts = F.when(condition, F.col("_batch"))
        return F.min(matched_ts).eqNullSafe(current_batch_ts) & F.max(
            matched_ts
        ).eqNullSafe(current_batch_ts)

    return (
        stream_df.withColumn("_batch", current_batch_ts)
        .groupBy(*keys)
        .agg(
            *(
                is_first_occurrence(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .filter(" or ".join(conditions))
    )
