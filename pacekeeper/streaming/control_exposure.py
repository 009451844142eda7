"""Detection of survey control hits from members recently exposed to the base campaign."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pacekeeper.cluster.folders import HadoopDirectory
from pacekeeper.cluster.joins import (
    join_many_to_many,
    fits_broadcast,
    join_dimension,
    bloom_prefilter,
)
from pacekeeper.cluster.scratch import materialized
from pacekeeper.functions.campaigns import (
    base_campaign,
    control_campaign,
    has_control_suffix,
)
from pacekeeper.functions.dates import DAY, WEEK, epoch_micros, floor_div
from pacekeeper.sources.tables import AppendTable, CompactingTable
from pacekeeper.streaming.job import StreamJob

_KEY = ["campaign", "member_id"]
_STATE_SCHEMA = "campaign string, member_id bigint, hit_ts timestamp_ntz, at bigint, is_control boolean"
_PAIRS_SCHEMA = "control_campaign string, member_id bigint, control_ts timestamp_ntz, exposure_ts timestamp_ntz"


class ControlExposure(StreamJob):
    """Appends each pair of a control hit and an exposure in the prior ``days`` days exactly once.

    Either hit may arrive first, and any campaign may get a control group later, so every hit must
    be retained. A stream-stream self-join would hold the entire log in the executors' state store.
    Hits are stored in a narrow state table instead. Each micro-batch reads only the relevant time
    range and shuffles little more than the control hits and those members' exposures.
    """

    def __init__(self, directory: HadoopDirectory, days: int) -> None:
        super().__init__(directory, days=days)
        self._reach = days * DAY
        self._seen = CompactingTable(
            directory / "seen", _STATE_SCHEMA, "at", partition_by=["is_control"]
        )
        self._pairs = AppendTable(directory / "pairs", _PAIRS_SCHEMA)

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        hits_df = stream_df.select("campaign", "member_id", "hit_ts").dropna()
        derived_columns = {
            "at": epoch_micros("hit_ts"),
            "is_control": has_control_suffix(),
        }
        return [
            self._to_table(
                hits_df.withColumns(derived_columns),
                self._seen,
                then=self._append_pairs,
            )
        ]

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _append_pairs(self, load_name: str) -> None:
        """Join new control hits to all exposures, and existing control hits to new exposures."""
        batch_df = self._seen.read_load(load_name)
        event_time = F.col("at")
        is_new = F.col("is_new")
        min_time, max_time = batch_df.agg(F.min(event_time), F.max(event_time)).first()
        if min_time is None:
            return
        history_df = self._seen.read_before(load_name)
        with self.folder.draft() as scratch_dir:
            batch_keys_df = batch_df.select(*_KEY).union(
                _select_control_hits(batch_df).select(*_KEY)
            )
            candidates_df = _select_control_hits(
                history_df.filter(event_time.between(min_time, max_time + self._reach))
            )
            if not fits_broadcast(batch_df):
                batch_keys_df = bloom_prefilter(
                    batch_keys_df, candidates_df.select(*_KEY)
                )
            prior_controls_df = join_dimension(
                candidates_df,
                batch_keys_df.distinct(),
                _KEY,
                "left_semi",
                no_larger_than=batch_df,
            )
            controls_df = materialized(
                _union_with_new_flag(_select_control_hits(batch_df), prior_controls_df),
                scratch_dir / "controls",
            )

            control_keys_df = controls_df.select(*_KEY).distinct()
            source_dfs = batch_df, history_df.filter(
                event_time.between(min_time - self._reach, max_time)
            )
            if not fits_broadcast(control_keys_df):
                source_dfs = [
                    bloom_prefilter(df, controls_df.select(*_KEY)) for df in source_dfs
                ]
            exposures_df = _union_with_new_flag(
                *(
                    join_dimension(df, control_keys_df, _KEY, "left_semi")
                    for df in source_dfs
                )
            )
            exposures_df = materialized(exposures_df, scratch_dir / "exposures")
            pairs_df = self._pair_up(controls_df.filter(is_new), exposures_df).union(
                self._pair_up(controls_df.filter(~is_new), exposures_df.filter(is_new))
            )
            self._pairs.write(load_name, pairs_df)

    def _pair_up(self, controls_df: DataFrame, exposures_df: DataFrame) -> DataFrame:
        """Range join control hits to the exposures in their lookback window.

        The exposure's week is part of the join key, which limits the candidates per control hit.
        """
        week = floor_div(F.col("at"), WEEK)
        lookback_weeks = F.explode(
            F.sequence(floor_div(F.col("at") - self._reach, WEEK), week)
        )
        pairs_df = join_many_to_many(
            exposures_df.select(*_KEY, week, "hit_ts").toDF(
                *_KEY, "week", "exposure_ts"
            ),
            controls_df.select(*_KEY, lookback_weeks, "hit_ts").toDF(
                *_KEY, "week", "control_ts"
            ),
            [*_KEY, "week"],
        )
        lead_time = epoch_micros("control_ts") - epoch_micros("exposure_ts")
        return pairs_df.filter(lead_time.between(0, self._reach)).select(
            control_campaign("campaign"), "member_id", "control_ts", "exposure_ts"
        )


def _select_control_hits(hits_df: DataFrame) -> DataFrame:
    """Return the control hits, with ``campaign`` replaced by the base campaign name."""
    return hits_df.filter("is_control").withColumn("campaign", base_campaign())


def _union_with_new_flag(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Union and deduplicate the hits, setting ``is_new`` on those absent from ``history_df``."""
    combined_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
        history_df.withColumn("is_new", F.lit(False))
    )
    return combined_df.groupBy(*_KEY, "hit_ts", "at").agg(
        F.bool_and("is_new").alias("is_new")
    )
