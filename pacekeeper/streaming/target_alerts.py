"""Alerts for campaigns that reach their monthly target between two reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pacekeeper.cluster.folders import HadoopDirectory
from pacekeeper.cluster.joins import join_dimension
from pacekeeper.cluster.scratch import materialized
from pacekeeper.cluster.timeline import with_running_aggregate
from pacekeeper.functions.campaigns import is_survey_control
from pacekeeper.functions.dates import Period, epoch_micros
from pacekeeper.functions.numbers import add_known
from pacekeeper.operators.delivery import filter_countable_hits, filter_hits_in_period
from pacekeeper.sources.tables import CompactingTable, UpsertTable
from pacekeeper.streaming.job import StreamJob

_ARRIVALS_SCHEMA = "campaign string, session_key bigint, loaded_ts timestamp_ntz"
_COUNTS_SCHEMA = "campaign string, count bigint"
_ALERTS_SCHEMA = (
    "campaign string, target bigint, reached_ts timestamp_ntz, sessions_at_alert bigint"
)


class TargetAlerts(StreamJob):
    """Emits one alert per campaign with the load time at which its monthly sessions reached the target.

    Control groups are never paused, so they are excluded. An alert is written by the batch that
    reaches the target, and moves earlier if late-arriving rows have an earlier load time. Rows
    loaded after the alert can't affect it and are dropped, so storage scales with targets rather
    than traffic. A per-campaign count of stored rows determines whether a batch has to scan them.
    """

    def __init__(
        self, folder: HadoopDirectory, targets: DataFrame, month: Period
    ) -> None:
        super().__init__(folder, month=str(month))
        self._targets = materialized(
            targets.filter((F.col("target") > 0) & ~is_survey_control())
        )
        self._month = month
        self._arrivals = CompactingTable(
            folder / "arrivals", _ARRIVALS_SCHEMA, "campaign"
        )
        self._tallies = UpsertTable(folder / "tallies", _COUNTS_SCHEMA, ["campaign"])
        self._alerts = UpsertTable(folder / "alerts", _ALERTS_SCHEMA, ["campaign"])

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        hits_df = filter_countable_hits(filter_hits_in_period(stream_df, self._month))
        arrivals_df = hits_df.select("campaign", "session_key", "loaded_ts")
        return [
            self._to_table(
                arrivals_df, self._arrivals, self._still_relevant, self._raise_alerts
            )
        ]

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _still_relevant(self, batch_df: DataFrame) -> DataFrame:
        alerts_df = self._alerts.read().select("campaign", "reached_ts")
        cutoffs_df = (
            self._targets.unionByName(alerts_df, allowMissingColumns=True)
            .groupBy("campaign")
            .agg(F.max("reached_ts").alias("reached_ts"))
        )
        within_cutoff = F.col("reached_ts").isNull() | (
            F.col("loaded_ts") <= F.col("reached_ts")
        )
        return (
            join_dimension(_get_first_load_times(batch_df), cutoffs_df, "campaign")
            .filter(within_cutoff)
            .drop("reached_ts")
        )

    def _raise_alerts(self, load_name: str) -> None:
        """Update the row counts, then evaluate the load's campaigns that may have reached their target."""
        deltas_df = self._arrivals.read_load(load_name).groupBy("campaign").count()
        counts_df = self._tallies.merged_with(
            deltas_df, {"count": add_known}, among=deltas_df.drop("count")
        )
        self._tallies.write(load_name, counts_df)
        with self.folder.draft() as scratch_dir:
            candidates_df = self._tallies.read_load(load_name).join(
                self._targets, "campaign"
            )
            candidates_df = materialized(
                candidates_df.filter(F.col("count") >= F.col("target")),
                scratch_dir / "due",
            )
            arrivals_df = (
                self._arrivals.read().limit(0)
                if candidates_df.isEmpty()
                else self._arrivals.read()
            )
            arrivals_df = join_dimension(
                arrivals_df,
                candidates_df.drop("count"),
                "campaign",
                key_counts=candidates_df,
            )
            self._alerts.write(
                load_name, _alerts(_get_first_load_times(arrivals_df, "target"))
            )


def _alerts(sessions_df: DataFrame) -> DataFrame:
    running_totals_df = with_running_aggregate(
        sessions_df.groupBy("campaign", "target", "loaded_ts").count(),
        "sessions",
        F.sum,
        F.col("count"),
        keys=["campaign"],
        position=epoch_micros("loaded_ts"),
    )
    reached_df = running_totals_df.filter(F.col("sessions") >= F.col("target"))
    return reached_df.groupBy("campaign", "target").agg(
        F.min("loaded_ts").alias("reached_ts"),
        F.min("sessions").alias("sessions_at_alert"),
    )


def _get_first_load_times(arrivals_df: DataFrame, *extra_keys: str) -> DataFrame:
    by_session = arrivals_df.groupBy("campaign", "session_key", *extra_keys)
    return by_session.agg(F.min("loaded_ts").alias("loaded_ts"))
