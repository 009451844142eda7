"""The cleaned engagement log, partitioned by day, with a quarantine table for rejected rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.folders import HadoopDirectory
from pacekeeper.cluster.joins import bloom_prefilter
from pacekeeper.cluster.scratch import materialized
from pacekeeper.functions.dates import is_valid_datekey
from pacekeeper.sources.growth import except_all_salted, find_new_rows
from pacekeeper.sources.schemas import TABLES, to_ddl
from pacekeeper.sources.tables import AppendTable

_COLUMNS = list(TABLES["campaign_hits"])

# Rows that match on these columns are duplicates, regardless of when they were loaded.
_DEDUP_COLUMNS = [name for name in _COLUMNS if name != "loaded_ts"]


class HitStore:
    """Validates and deduplicates hits, writing each row to either ``accepted`` or ``quarantine``.

    Loads may arrive out of order. A duplicate of an accepted hit with an earlier ``loaded_ts`` is
    also accepted. The row it supersedes is recorded in ``displaced`` and counted as a 'repeat'.
    """

    def __init__(self, directory: HadoopDirectory) -> None:
        schema = to_ddl(TABLES["campaign_hits"])
        self._folder = directory
        self.accepted = AppendTable(
            directory / "accepted", schema, partition_by=["datekey"]
        )
        self.quarantine = AppendTable(
            directory / "quarantine", f"{schema}, outcome string"
        )
        self.displaced = AppendTable(directory / "displaced", schema)

    def clean_hits(self) -> DataFrame:
        """Return the valid hits, deduplicated to the earliest loaded row of each."""
        accepted_df = self.accepted.read()
        displaced_df = self.displaced.read()
        return accepted_df.join(
            displaced_df,
            _null_safe_equal(accepted_df, displaced_df, _COLUMNS),
            "left_anti",
        )

    def catch_up(self, log_df: DataFrame) -> None:
        """Ingest the rows of an append-only log that are not yet stored, as a single load."""
        load_count = len(self.accepted.loads())
        if not load_count:
            return self.ingest("growth-1", log_df)
        self._note_displaced()
        stored_df = self.accepted.read().unionByName(
            self.quarantine.read().drop("outcome")
        )
        if (new_df := find_new_rows(log_df, stored_df)) is not None:
            with self._folder.draft() as scratch_dir:
                self.ingest(
                    f"growth-{load_count + 1}",
                    materialized(new_df, scratch_dir / "unseen"),
                )

    def ingest(self, load_name: str, hits_df: DataFrame) -> None:
        """Ingest a load of raw hits. Idempotent: a retry only completes unfinished writes.

        Invalid rows are quarantined with the ``outcome`` 'no_campaign' or 'bad_date'. Valid rows
        are quarantined as 'repeat' if they duplicate an earlier hit in this load or a previous one.
        """
        hits_df = hits_df.select(*_COLUMNS)
        valid_df = hits_df.filter(_rejection_reason().isNull())
        self.accepted.write(
            load_name, lambda: self._new_hits(valid_df).hint("rebalance", "datekey")
        )
        is_first_load = load_name == self.accepted.loads()[0]
        rejected_df = _get_remaining_hits(
            hits_df, self.accepted.read_load(load_name), is_first_load
        )
        outcome = F.coalesce(_rejection_reason(), F.lit("repeat"))
        self.quarantine.write(load_name, rejected_df.withColumn("outcome", outcome))
        self._note_displaced()

    def summary(self) -> DataFrame:
        """Return row and distinct session counts per ``load_date`` and ``outcome``."""
        return (
            self.quarantine.read()
            .unionByName(self.clean_hits().withColumn("outcome", F.lit("accepted")))
            .unionByName(self.displaced.read().withColumn("outcome", F.lit("repeat")))
            .groupBy(F.to_date("loaded_ts").alias("load_date"), "outcome")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("session_key").alias("sessions"),
            )
        )

    def _new_hits(self, valid_df: DataFrame) -> DataFrame:
        """Return each hit's earliest row, unless stored with the same or an earlier ``loaded_ts``."""
        deduped_df = valid_df.groupBy(*_DEDUP_COLUMNS).agg(
            F.min("loaded_ts").alias("loaded_ts")
        )
        if not self.accepted.loads():
            return deduped_df
        stored_df = _filter_to_load_dates(valid_df, self.accepted.read())
        is_stored = _null_safe_equal(deduped_df, stored_df, _DEDUP_COLUMNS) & (
            stored_df["loaded_ts"] <= deduped_df["loaded_ts"]
        )
        return deduped_df.join(stored_df, is_stored, "left_anti")

    def _note_displaced(self) -> None:
        """Record the rows superseded by each load, including loads that were interrupted."""
        processed_loads = set(self.displaced.loads())
        for load_name in (
            name for name in self.accepted.loads()[1:] if name not in processed_loads
        ):
            load_df = self.accepted.read_load(load_name)
            displaced_df = self.displaced.read()
            stored_df = _filter_to_load_dates(
                load_df, self.accepted.read_before(load_name)
            )
            duplicates_df = stored_df.join(
                load_df,
                _null_safe_equal(stored_df, load_df, _DEDUP_COLUMNS),
                "left_semi",
            )
            self.displaced.write(
                load_name,
                duplicates_df.join(
                    displaced_df,
                    _null_safe_equal(duplicates_df, displaced_df, _COLUMNS),
                    "anti",
                ),
            )


def _rejection_reason() -> Column:
    """Return the reason a hit fails row-level validation, or null if it is valid."""
    return (
        F.when(F.coalesce(F.trim("campaign"), F.lit("")) == "", "no_campaign")
        .when(is_valid_datekey(), None)
        .otherwise("bad_date")
    )


def _get_remaining_hits(
    hits_df: DataFrame, accepted_df: DataFrame, is_first_load: bool
) -> DataFrame:
    """Return the multiset difference (``EXCEPT ALL``) of a load's hits and its accepted rows.

    Most hits are accepted, so both sides are first counted per hash bucket (the ``lot`` column).
    Full rows are compared only in buckets whose counts differ. All invalid hits share the null
    bucket, which keeps the Bloom filter small. A store's first load accepts exactly one row per
    valid hit, so its accepted rows don't need to be counted.
    """
    bucket = F.xxhash64(*_DEDUP_COLUMNS) if is_first_load else F.hash(*_COLUMNS)
    hits_df = hits_df.withColumn("lot", F.when(_rejection_reason().isNull(), bucket))
    accepted_df = accepted_df.withColumn("lot", bucket)
    if is_first_load:
        mismatched_df = (
            hits_df.groupBy("lot").count().filter("count > 1 or lot is null")
        )
    else:
        signed_df = hits_df.select("lot", F.lit(1).alias("sign")).union(
            accepted_df.select("lot", F.lit(-1))
        )
        mismatched_df = (
            signed_df.groupBy("lot")
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
        )
    return except_all_salted(
        *(
            bloom_prefilter(df, mismatched_df.select("lot")).drop("lot")
            for df in (hits_df, accepted_df)
        )
    )


def _filter_to_load_dates(load_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    return stored_df.filter(
        F.col("datekey").isin(load_df.agg(F.collect_set("datekey")).first()[0])
    )


def _null_safe_equal(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> Column:
    return reduce(and_, (left_df[name].eqNullSafe(right_df[name]) for name in columns))
