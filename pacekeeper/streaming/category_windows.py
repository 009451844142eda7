"""Delivery per therapeutic category over sliding windows with a one-hour slide."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pacekeeper.cluster.folders import HadoopDirectory
from pacekeeper.cluster.joins import fits_broadcast, join_dimension
from pacekeeper.cluster.tasks import small_tasks
from pacekeeper.functions.dates import HOUR, hour_slot_start, time_slot
from pacekeeper.functions.numbers import add_known
from pacekeeper.sources.tables import CompactingTable, UpsertTable
from pacekeeper.streaming.job import StreamJob

_SCHEMA = (
    "category string, window_start timestamp_ntz, hit_rows bigint, sessions bigint"
)
_STATE_SCHEMA = "category string, session_key bigint, hour bigint"
_SESSION_KEY_COLUMNS = ["session_key", "category"]

# Windows per bitmap: the 63 value bits of a signed long, minus one to avoid overflow.
_BITMAP_WIDTH = 62


class CategoryWindows(StreamJob):
    """Counts hits and exact distinct sessions per category and sliding window of ``hours`` hours.

    Hits can arrive arbitrarily late, so all are retained in a narrow state table, from which a
    micro-batch shuffles only the hours that share a window with it. Windows are indexed by start
    hour and grouped into blocks. A session's windows within a block are encoded as a bitmap, so a
    hit usually produces a single row instead of one per window.
    """

    def __init__(
        self, directory: HadoopDirectory, categories: DataFrame, hours: int
    ) -> None:
        super().__init__(directory, hours=hours, sessions_in="seen")
        self._categories = categories
        self._hours = hours
        self._seen = CompactingTable(directory / "seen", _STATE_SCHEMA, "hour")
        self._windows = UpsertTable(
            directory / "windows", _SCHEMA, ["category", "window_start"]
        )

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        hourly_df = stream_df.select(
            "campaign", "session_key", time_slot("hit_ts", HOUR).alias("hour")
        )
        hits_df = hourly_df.dropna(subset=["campaign", "hour"])
        return [
            self._to_table(hits_df, self._seen, self._categorized, self._update_windows)
        ]

    def read(self) -> DataFrame:
        return self._windows.read()

    def _categorized(self, hits_df: DataFrame) -> DataFrame:
        return join_dimension(hits_df, self._categories, "campaign").drop("campaign")

    def _update_windows(self, load_name: str) -> None:
        batch_df = self._seen.read_load(load_name)
        hour = F.col("hour")
        hit_counts_df = (
            batch_df.groupBy("category", "hour")
            .agg(F.count("*").alias("hit_rows"))
            .withColumn("window", F.explode(F.sequence(hour - (self._hours - 1), hour)))
        )
        session_counts_df = self._new_sessions(batch_df, self._in_reach(load_name))
        merge_functions = {"hit_rows": add_known, "sessions": add_known}
        deltas_df = (
            hit_counts_df.unionByName(session_counts_df, allowMissingColumns=True)
            .groupBy("category", hour_slot_start(F.col("window")).alias("window_start"))
            .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in merge_functions))
        )
        with small_tasks(batch_df):
            self._windows.write(
                load_name, self._windows.merged_with(deltas_df, merge_functions)
            )

    def _in_reach(self, load_name: str) -> DataFrame:
        """Return prior hits that may share both a session and a window with a hit in this load."""
        batch_df = self._seen.read_load(load_name)
        history_df = self._seen.read_before(load_name)
        hours = batch_df.agg(F.collect_set("hour")).first()[0]
        max_offset = self._hours - 1
        candidate_hours = sorted(
            {
                hour + offset
                for hour in hours
                for offset in range(-max_offset, max_offset + 1)
            }
        )
        history_df = history_df.filter(
            f"hour IN ({', '.join(map(str, candidate_hours)) or 'NULL'})"
        )
        if fits_broadcast(batch_df):
            return history_df.join(
                F.broadcast(batch_df.select(*_SESSION_KEY_COLUMNS)),
                _SESSION_KEY_COLUMNS,
                "left_semi",
            )
        return history_df

    def _new_sessions(self, batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
        """Return partial counts of the ``sessions`` that are new to each category and ``window``."""
        first_window = F.col("hour") - (self._hours - 1)
        last_window = F.col("hour")
        block = F.col("block")
        block_bounds = (
            window - F.pmod(window, F.lit(_BITMAP_WIDTH))
            for window in (first_window, last_window)
        )
        start_bit = F.greatest(first_window - block, F.lit(0))
        end_bit = F.least(last_window + 1 - block, F.lit(_BITMAP_WIDTH))
        window_bitmap = _bit_mask(end_bit) - _bit_mask(start_bit)
        history_bitmap = F.bit_or(
            F.when(F.col("is_earlier"), window_bitmap).otherwise(0)
        )
        return (
            history_df.withColumn("is_earlier", F.lit(True))
            .unionByName(batch_df, allowMissingColumns=True)
            .dropna(subset="session_key")
            .withColumn(
                "block", F.explode(F.sequence(*block_bounds, F.lit(_BITMAP_WIDTH)))
            )
            .groupBy(*_SESSION_KEY_COLUMNS, "block")
            .agg((F.bit_or(window_bitmap) - history_bitmap).alias("entered"))
            .groupBy("category", "block", "entered")
            .agg(F.count("*").alias("sessions"))
            .withColumn(
                "window", F.explode(F.sequence(block, block + (_BITMAP_WIDTH - 1)))
            )
            .filter(
                F.col("entered").bitwiseAND(_bit_mask(F.col("window") - block)) != 0
            )
            .select("category", "window", "sessions")
        )


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
