"""Sessionize each member's hits into visits by inactivity, to cross-check the portal's session keys.

Time is divided into slots as long as the inactivity gap that ends a visit. A member's hits in one
slot always belong to the same visit, so a skewed member, such as a kiosk, is sessionized at slot
level and aggregated across all tasks. All other members need only a single shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pacekeeper.cluster.folders import HadoopDirectory
from pacekeeper.cluster.joins import fits_broadcast, max_rows_per_key, split_skewed_keys
from pacekeeper.cluster.scratch import materialized
from pacekeeper.cluster.tasks import small_tasks
from pacekeeper.functions.dates import DAY, MINUTE, epoch_micros, floor_div, time_slot
from pacekeeper.sources.tables import CompactingTable, UpsertTable
from pacekeeper.streaming.job import StreamJob

# Activity is clustered by ``shelf``, a bucket id made of the day and one of this many member hash buckets.
BUCKETS_PER_DAY = 16

_SLOT_KEY = ["member_id", "slot"]
_KEY = ["member_id", "first_slot"]
_ACTIVITY_SCHEMA = (
    "member_id bigint, slot bigint, session_key bigint, campaign string,"
    " first_ts timestamp_ntz, last_ts timestamp_ntz, hit_rows bigint, shelf bigint"
)
_VISITS_SCHEMA = (
    "member_id bigint, first_slot bigint, last_slot bigint, visit_start timestamp_ntz,"
    " visit_end timestamp_ntz, hit_rows bigint, sessions bigint, campaigns bigint"
)


class MemberVisits(StreamJob):
    """Groups hits into visits that end when a member is inactive for more than ``pause_minutes``.

    Spark's session windows are final once the watermark passes, whereas here a late hit may merge
    two visits at any time. Each batch therefore reopens the visits that its hits overlap or adjoin,
    and rebuilds them from the stored activity, reading only the affected buckets.
    """

    def __init__(self, folder: HadoopDirectory, pause_minutes: int) -> None:
        super().__init__(folder, pause_minutes=pause_minutes)
        self._pause = pause_minutes * MINUTE
        self._activity = CompactingTable(folder / "activity", _ACTIVITY_SCHEMA, "shelf")
        self._visits = UpsertTable(folder / "visits", _VISITS_SCHEMA, _KEY)

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        hits_df = stream_df.select("member_id", "hit_ts", "session_key", "campaign")
        valid_df = hits_df.dropna(subset=["member_id", "hit_ts"])
        observations: list[Observation] = []

        def summarize(batch_df: DataFrame) -> DataFrame:
            observations.append(Observation())
            return self._summarize(batch_df).observe(
                observations[-1], *_activity_summary_columns()
            )

        def rebuild(load_name: str) -> None:
            self._rebuild_visits(
                load_name, observations.pop().get if observations else None
            )

        return [self._to_table(valid_df, self._activity, summarize, rebuild)]

    def read(self) -> DataFrame:
        return _drop_tombstones(self._visits.read()).drop("first_slot", "last_slot")

    def _summarize(self, hits_df: DataFrame) -> DataFrame:
        slot = time_slot("hit_ts", self._pause).alias("slot")
        activity_df = hits_df.groupBy("member_id", slot, "session_key", "campaign").agg(
            F.min("hit_ts").alias("first_ts"),
            F.max("hit_ts").alias("last_ts"),
            F.count("*").alias("hit_rows"),
        )
        return activity_df.withColumn("shelf", self._shelf())

    def _shelf(self) -> Column:
        day = floor_div(F.col("slot") * self._pause, DAY)
        return day * BUCKETS_PER_DAY + F.pmod(
            F.xxhash64("member_id"), F.lit(BUCKETS_PER_DAY)
        )

    def _reopened(self, slots_df: DataFrame, min_slot: int) -> DataFrame:
        """Return the stored visits that contain or adjoin any of the slots, which start at ``min_slot``."""
        members_df = (
            slots_df.select("member_id").distinct()
            if fits_broadcast(slots_df)
            else None
        )
        visits_df = _drop_tombstones(
            self._visits.read(F.col("last_slot") >= min_slot - 1, among=members_df)
        )
        nearby_slot = F.explode(
            F.sequence(F.col("first_slot") - 1, F.col("last_slot") + 1)
        )
        return (
            visits_df.select(
                *_KEY,
                F.col("last_slot").alias("former_last_slot"),
                nearby_slot.alias("slot"),
            )
            .join(slots_df, _SLOT_KEY, "left_semi")
            .drop("slot")
            .distinct()
        )

    def _activity_before(self, load_name: str, slots_df: DataFrame) -> DataFrame:
        buckets = slots_df.agg(F.collect_set(self._shelf())).first()[0]
        bucket_filter = f"shelf IN ({', '.join(map(str, buckets)) or 'NULL'})"
        return (
            self._activity.read_before(load_name)
            .filter(bucket_filter)
            .join(slots_df, _SLOT_KEY, "left_semi")
        )

    def _rebuild_visits(self, load_name: str, stats: dict[str, int] | None) -> None:
        """Upsert the visits affected by a load.

        Each reopened visit adds a stub row, which becomes a tombstone (null ``visit_start``) if the
        visit is merged into another. ``stats`` are observed while the load is written, or recomputed
        here if it was written before a restart.
        """
        new_df = self._activity.read_load(load_name)
        stats = stats or new_df.agg(*_activity_summary_columns()).first().asDict()
        with self.folder.draft() as scratch_dir, small_tasks(new_df):
            slots_df = new_df.select(*_SLOT_KEY).distinct()
            reopened_df = materialized(
                self._reopened(slots_df, stats["slot"]), scratch_dir / "reopened"
            )
            activity_df, max_member_rows = new_df, stats["most"]
            if not reopened_df.isEmpty():
                visit_slot = F.explode(
                    F.sequence("first_slot", "former_last_slot")
                ).alias("slot")
                prior_df = self._activity_before(
                    load_name, reopened_df.select("member_id", visit_slot)
                )
                prior_df = prior_df.observe(
                    observation := Observation(), *_activity_summary_columns()
                )
                activity_df = new_df.unionByName(
                    materialized(prior_df, scratch_dir / "earlier")
                )
                # Doubling covers the stubs: a member has at most one per row of prior activity.
                max_member_rows += 2 * observation.get["most"]
            stubs_df = reopened_df.withColumnRenamed("former_last_slot", "slot")
            combined_df = activity_df.drop("shelf").unionByName(
                stubs_df, allowMissingColumns=True
            )
            regular_df, *skewed_dfs = split_skewed_keys(
                combined_df, "member_id", scratch_dir / "busy", max_member_rows
            )
            visits_df = self._usual_visits(regular_df)
            if skewed_dfs:
                visits_df = visits_df.unionByName(
                    self._busy_visits(*skewed_dfs, scratch_dir / "continued")
                )
            self._visits.write(load_name, visits_df)

    def _usual_visits(self, df: DataFrame) -> DataFrame:
        """Build the visits of non-skewed members. Only stub rows have ``first_slot`` set on input."""
        member_window = Window.partitionBy("member_id").orderBy("first_ts")
        preceding_window = member_window.rowsBetween(Window.unboundedPreceding, -1)
        gap = epoch_micros("first_ts") - F.max(epoch_micros("last_ts")).over(
            preceding_window
        )
        is_stub_or_continuation = F.col("first_ts").isNull() | (gap <= self._pause)
        marked_df = df.withColumn(
            "opening", F.when(is_stub_or_continuation, None).otherwise(F.col("slot"))
        )
        first_slot = F.coalesce("first_slot", F.max("opening").over(member_window))
        return _aggregate_visits(
            marked_df.withColumn("first_slot", first_slot), _count_distinct_via_set
        )

    def _busy_visits(self, df: DataFrame, scratch_dir: HadoopDirectory) -> DataFrame:
        """Build the visits of skewed members, who may have any number of rows."""
        activity_df = df.dropna(subset="first_ts")
        stubs_df = df.dropna(subset="first_slot")
        continued_df = materialized(self._continued_slots(activity_df), scratch_dir)
        assigned_df = activity_df.drop("first_slot").join(
            continued_df, _SLOT_KEY, "left"
        )
        assigned_df = assigned_df.withColumn(
            "first_slot", F.coalesce("first_slot", "slot")
        )
        return _aggregate_visits(assigned_df.unionByName(stubs_df), F.count_distinct)

    def _continued_slots(self, activity_df: DataFrame) -> DataFrame:
        """Return the slots that continue a visit, each with that visit's ``first_slot``."""
        member_window = Window.partitionBy("member_id").orderBy("slot")
        is_continuation = (
            F.col("first") - F.lag("last").over(member_window) <= self._pause
        )
        return (
            activity_df.groupBy("member_id", "slot")
            .agg(
                F.min(epoch_micros("first_ts")).alias("first"),
                F.max(epoch_micros("last_ts")).alias("last"),
            )
            .withColumn(
                "opening", F.when(is_continuation, None).otherwise(F.col("slot"))
            )
            .select(
                "member_id",
                "slot",
                F.max("opening").over(member_window).alias("first_slot"),
            )
            .filter(F.col("first_slot") < F.col("slot"))
        )


def _activity_summary_columns() -> list[Column]:
    """Return aggregates for the earliest slot (``slot``) and the maximum rows per member (``most``)."""
    min_slot = F.coalesce(F.min("slot"), F.lit(0))
    return [min_slot.alias("slot"), max_rows_per_key("member_id").alias("most")]


def _aggregate_visits(
    df: DataFrame, count_distinct: Callable[[str], Column]
) -> DataFrame:
    return df.groupBy(*_KEY).agg(
        F.max("slot").alias("last_slot"),
        F.min("first_ts").alias("visit_start"),
        F.max("last_ts").alias("visit_end"),
        F.sum("hit_rows").alias("hit_rows"),
        count_distinct("session_key").alias("sessions"),
        count_distinct("campaign").alias("campaigns"),
    )


def _count_distinct_via_set(name: str) -> Column:
    """Count distinct values without the extra shuffles that two ``count_distinct`` calls require."""
    return F.size(F.collect_set(name)).cast("bigint")


def _drop_tombstones(visits_df: DataFrame) -> DataFrame:
    return visits_df.filter(F.col("visit_start").isNotNull())
