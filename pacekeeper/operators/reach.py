"""Campaign reach and frequency, delivery by state, and control group contamination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_dimension
from pacekeeper.functions.campaigns import (
    base_campaign,
    control_campaign,
    has_control_suffix,
)
from pacekeeper.operators.delivery import count_sessions, filter_countable_hits
from pacekeeper.operators.members import get_member_states


def get_campaign_members(hits: DataFrame) -> DataFrame:
    """Return the distinct non-null (``campaign``, ``member_id``) pairs in the hits."""
    identified_hits = hits.filter(
        F.col("campaign").isNotNull() & F.col("member_id").isNotNull()
    )
    return identified_hits.select("campaign", "member_id").distinct()


def compute_reach_and_frequency(hits: DataFrame) -> DataFrame:
    """Compute each campaign's member count and its distribution of sessions per member.

    The exact median is computed from a frequency histogram, which stays small for any audience size.
    """
    identified_hits = filter_countable_hits(hits).filter(F.col("member_id").isNotNull())
    histogram = (
        count_sessions(identified_hits, "member_id", name="frequency")
        .groupBy("campaign", "frequency")
        .count()
    )
    frequency = F.col("frequency")
    member_count = F.col("count")
    return histogram.groupBy("campaign").agg(
        F.sum(member_count).alias("members"),
        F.sum(F.when(frequency == 1, member_count).otherwise(0)).alias("members_once"),
        F.sum(F.when(frequency >= 3, member_count).otherwise(0)).alias(
            "members_3_plus"
        ),
        (F.sum(frequency * member_count) / F.sum(member_count)).alias("mean_frequency"),
        F.percentile(frequency, 0.5, member_count).alias("median_frequency"),
        F.max(frequency).alias("max_frequency"),
    )


def count_delivery_by_state(hits: DataFrame, audience: DataFrame) -> DataFrame:
    """Count each campaign's sessions and members by ``state`` ('unknown' if missing or ambiguous)."""
    countable_hits = filter_countable_hits(hits).select(
        "campaign", "session_key", "member_id"
    )
    return (
        join_dimension(countable_hits, get_member_states(audience), "member_id", "left")
        .fillna({"state": "unknown"})
        .groupBy("campaign", "state")
        .agg(
            F.count_distinct("session_key").alias("sessions"),
            F.count_distinct("member_id").alias("members"),
        )
    )


def measure_control_contamination(hits: DataFrame) -> DataFrame:
    """Count the members of each survey control group who were also exposed to the base campaign.

    Every hit is keyed by its own campaign, and control hits are also duplicated under their base
    campaign. A single per-member aggregation then covers both groups without a self-join.
    """
    control_flags = F.when(has_control_suffix(), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    as_control = F.col("as_control")
    campaign_key = F.when(as_control, base_campaign()).otherwise(F.col("campaign"))
    member_exposure = (
        hits.filter(F.col("campaign").isNotNull())
        .withColumn("as_control", F.explode(control_flags))
        .groupBy(campaign_key.alias("base_campaign"), "member_id")
        .agg(
            F.bool_or(as_control).alias("in_control"),
            F.bool_or(~as_control).alias("in_base"),
            F.min(F.when(as_control, F.col("hit_ts"))).alias("control_ts"),
            F.min(F.when(~as_control, F.col("hit_ts"))).alias("base_ts"),
        )
    )

    def count_members_if(condition: Column) -> Column:
        return F.count(F.when(condition, F.col("member_id")))

    in_control = F.col("in_control")
    in_base = F.col("in_base")
    counts = member_exposure.groupBy("base_campaign").agg(
        F.bool_or(in_control).alias("has_control"),
        count_members_if(in_control).alias("control_members"),
        count_members_if(in_base).alias("base_members"),
        count_members_if(in_control & in_base).alias("shared_members"),
        count_members_if(F.col("base_ts") < F.col("control_ts")).alias("exposed_first"),
    )
    return (
        counts.filter("has_control")
        .drop("has_control")
        .select(
            control_campaign("base_campaign"),
            "*",
            F.try_divide("shared_members", "control_members").alias("contamination"),
        )
    )
