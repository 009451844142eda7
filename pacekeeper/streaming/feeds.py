"""Streaming jobs that route valid rows to an output table and invalid rows to a quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pacekeeper.cluster.folders import HadoopDirectory
from pacekeeper.cluster.timeline import get_latest_per_key
from pacekeeper.functions.dates import is_valid_datekey, month_key
from pacekeeper.operators import geo_lists
from pacekeeper.sources.tables import AppendTable, UpsertTable
from pacekeeper.streaming.job import StreamJob, emit_first_occurrences


class BillableSessions(StreamJob):
    """An append-only billing feed, deduplicated by campaign, session and month."""

    _SCHEMA = "campaign string, session_key bigint, month_key int"

    def __init__(self, directory: HadoopDirectory) -> None:
        super().__init__(directory)
        self._feed = AppendTable(directory / "feed", self._SCHEMA)

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        has_keys = F.col("campaign").isNotNull() & F.col("session_key").isNotNull()
        is_valid = has_keys & is_valid_datekey().eqNullSafe(True)
        sessions_df = emit_first_occurrences(
            stream_df.filter(is_valid).withColumn("month_key", month_key()),
            ["campaign", "session_key", "month_key"],
            is_new=F.lit(True),
        )
        return [
            self._to_table(sessions_df.drop("is_new"), self._feed),
            self._to_files("quarantine", stream_df.filter(~is_valid)),
        ]

    def read(self) -> DataFrame:
        return self._feed.read()

    def quarantine(self) -> DataFrame:
        """Return the hits with a null campaign, a null session key or an invalid date key."""
        return self._read_files("quarantine")


class LatestForecasts(StreamJob):
    """Keeps the latest snapshot per campaign and monitor, ignoring late rows for older dates."""

    _KEY = ("campaign", "monitor_name")
    _SCHEMA = (
        "campaign string, monitor_name string, snapshot_id bigint, snapshot_date date,"
        " rate_classification string, delivery_target bigint, delivered_engagements bigint,"
        " projected_engagements double"
    )

    def __init__(self, directory: HadoopDirectory) -> None:
        super().__init__(directory)
        self._latest = UpsertTable(directory / "latest", self._SCHEMA, self._KEY)

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        has_keys = F.col("campaign").isNotNull() & F.col("monitor_name").isNotNull()
        latest_df = get_latest_per_key(
            stream_df.filter(has_keys), self._KEY, ["snapshot_date", "snapshot_id"]
        )
        return [
            self._to_table(latest_df, self._latest),
            self._to_files("quarantine", stream_df.filter(~has_keys)),
        ]

    def read(self) -> DataFrame:
        return self._latest.read()

    def quarantine(self) -> DataFrame:
        """Return the snapshots with a null campaign or monitor name."""
        return self._read_files("quarantine")


class GeoRuleFeed(StreamJob):
    """Emits either a rule or a rejection for each submitted geographic list."""

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        return [
            self._to_files("rules", geo_lists.rules(stream_df)),
            self._to_files("rejected", geo_lists.rejections(stream_df)),
        ]

    def read(self) -> DataFrame:
        results_df = self._read_files("rules").unionByName(
            self._read_files("rejected"), allowMissingColumns=True
        )
        is_accepted = F.col("rule").isNotNull().alias("accepted")
        return results_df.select("list_id", is_accepted, "tokens", "rule", "message")
