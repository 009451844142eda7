"""Repair the engagement log using audit findings, and measure the effect on delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_dimension
from pacekeeper.cluster.resources import run_concurrently
from pacekeeper.cluster.scratch import materialized
from pacekeeper.functions.dates import Period, is_valid_datekey, to_datekey
from pacekeeper.operators.delivery import filter_countable_hits, filter_hits_in_period
from pacekeeper.operators.name_matching import suggest_names

# Names and types of the columns that ``repair_hits`` adds to the log.
REPAIR_COLUMNS = {
    "original_campaign": "string",
    "original_datekey": "int",
    "is_robot": "boolean",
}


def repair_hits(
    hits: DataFrame, monitor_output: DataFrame, suspect_sessions: DataFrame
) -> DataFrame:
    """Correct campaign names and date keys, preserving the row count and the original values.

    An unmonitored name is replaced with the monitored name it is a misspelling of. An invalid date
    key is replaced with the date of ``hit_ts``. Values that can't be repaired are left unchanged.
    ``is_robot`` flags the rows of ``suspect_sessions``, which lists sessions and their ``hit_rows``
    counts.
    """
    suspect_counts = suspect_sessions.select(
        "session_key", F.col("hit_rows").alias("count")
    )
    count_dfs = [hits.groupBy("campaign").count(), suspect_counts]
    campaign_counts, bot_sessions = run_concurrently(
        hits.sparkSession, materialized, count_dfs
    )
    corrections = suggest_names(monitor_output, [campaign_counts]).dropna()
    corrections = materialized(
        corrections.selectExpr("unknown_name as campaign", "suggested_campaign")
    )

    # Null session keys bypass the join: they can't match a bot and would all shuffle to one partition.
    has_session = F.col("session_key").isNotNull()
    joined_hits = join_dimension(
        hits.filter(has_session), bot_sessions, "session_key", "left"
    )
    all_hits = joined_hits.unionByName(
        hits.filter(~has_session), allowMissingColumns=True
    )
    valid_datekey = F.when(is_valid_datekey(), F.col("datekey"))
    return (
        join_dimension(
            all_hits, corrections, "campaign", "left", key_counts=campaign_counts
        )
        .withColumns(
            {
                "original_campaign": F.col("campaign"),
                "original_datekey": F.col("datekey"),
                "campaign": F.coalesce("suggested_campaign", "campaign"),
                "datekey": F.coalesce(valid_datekey, to_datekey("hit_ts"), "datekey"),
                "is_robot": F.col("count").isNotNull(),
            }
        )
        .select(*hits.columns, *REPAIR_COLUMNS)
    )


def measure_repair_effects(
    repaired_hits: DataFrame, targets: DataFrame, month: Period
) -> DataFrame:
    """Count monthly sessions before and after repair, and each repair's effect, per campaign in ``targets``.

    A repair only moves rows into a monitored campaign or into the month, never out, so the counts
    for every stage can be derived from the repaired rows.
    """
    was_in_month = month.holds("original_datekey")
    was_reported = was_in_month & (F.col("campaign") == F.col("original_campaign"))
    reported = F.count_if("reported")
    after_name_fix = F.count_if("renamed")
    after_date_fix = F.count("*")
    counts = (
        filter_countable_hits(filter_hits_in_period(repaired_hits, month))
        .groupBy("campaign", "session_key", "is_robot")
        .agg(
            F.bool_or(was_reported).alias("reported"),
            F.bool_or(was_in_month).alias("renamed"),
        )
        .groupBy("campaign")
        .agg(
            reported.alias("reported_sessions"),
            (after_name_fix - reported).alias("renamed_sessions"),
            (after_date_fix - after_name_fix).alias("redated_sessions"),
            F.count_if("is_robot").alias("removed_sessions"),
            F.count_if(~F.col("is_robot")).alias("repaired_sessions"),
        )
    )
    valid_target = F.when(F.col("target") > 0, F.col("target"))
    return (
        targets.join(counts, "campaign", "left")
        .fillna(0, counts.columns[1:])
        .withColumn("met_before", F.col("reported_sessions") >= valid_target)
        .withColumn("met_after", F.col("repaired_sessions") >= valid_target)
    )
