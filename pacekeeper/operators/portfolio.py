"""Aggregate delivery across campaigns by therapeutic category and by manufacturer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_dimension
from pacekeeper.functions.dates import Period
from pacekeeper.operators.campaigns import semi_join_campaigns
from pacekeeper.operators.delivery import (
    get_campaign_sessions,
    count_sessions,
    filter_countable_hits,
    filter_hits_in_period,
    collect_session_periods,
)


def roll_up_by_category_month(hits: DataFrame, categories: DataFrame) -> DataFrame:
    """Count distinct campaigns, sessions and engagements by category and month, with all subtotals.

    An engagement is a (campaign, session) pair. Engagements are additive across campaigns, so
    engagement and campaign counts are rolled up from per-campaign counts. Only sessions need a
    separate distinct count.
    """
    engagements = collect_session_periods(
        filter_countable_hits(hits), F.col("month_key"), "months"
    )
    rollup_categories = categories.withColumn(
        "category", F.explode(_append_subtotal_null(F.array("category")))
    ).distinct()
    campaign_rollup = (
        engagements.select(
            "campaign",
            F.explode(_append_subtotal_null(F.col("months"))).alias("month_key"),
        )
        .groupBy("campaign", "month_key")
        .count()
        .join(rollup_categories, "campaign")
        .groupBy("category", "month_key")
        .agg(F.count("*").alias("campaigns"), F.sum("count").alias("engagements"))
    )
    # Each collected group maps to an output row, so a session's set is bounded by categories x months.
    session_rollup = (
        join_dimension(engagements, categories, "campaign")
        .withColumn("month_key", F.explode("months"))
        .groupBy("session_key")
        .agg(F.collect_set(F.struct("category", "month_key")).alias("groups"))
        .select(
            F.inline(
                F.array_distinct(
                    F.flatten(F.transform("groups", _expand_grouping_sets))
                )
            )
        )
        .groupBy("category", "month_key")
        .agg(F.count("*").alias("sessions"))
    )
    has_category = F.col("category").isNotNull()
    has_month = F.col("month_key").isNotNull()
    grain = (
        F.when(has_category & has_month, "category_month")
        .when(has_category, "category")
        .when(has_month, "month")
        .otherwise("total")
    )
    return (
        campaign_rollup.unionByName(session_rollup, allowMissingColumns=True)
        .groupBy(grain.alias("grain"), "category", "month_key")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("campaigns", "sessions", "engagements")
            )
        )
    )


def _append_subtotal_null(values: Column) -> Column:
    """Append a null, which represents all values in a subtotal row."""
    return F.array_append(values, None)


def _expand_grouping_sets(group: Column) -> Column:
    return F.array(
        *(
            F.struct(category.alias("category"), month.alias("month_key"))
            for category in (group["category"], F.lit(None))
            for month in (group["month_key"], F.lit(None))
        )
    )


def build_manufacturer_scorecard(
    hits: DataFrame, contracts: DataFrame, manufacturers: DataFrame
) -> DataFrame:
    """Summarize contracted volume, delivered volume and distinct sessions per manufacturer."""
    campaign_manufacturers = semi_join_campaigns(manufacturers.dropna(), contracts)
    sessions = get_campaign_sessions(hits)
    delivered = F.zeroifnull("count")
    contracted = F.col("contracted_total")
    fulfilment = (
        campaign_manufacturers.join(contracts, "campaign")
        .join(sessions.groupBy("campaign").count(), "campaign", "left")
        .groupBy("manufacturer")
        .agg(
            F.count("*").alias("campaigns"),
            F.count_if(delivered >= contracted).alias("completed_campaigns"),
            F.sum(contracted).alias("contracted"),
            F.sum(delivered).alias("delivered"),
            F.sum(F.least(delivered, contracted)).alias("delivered_in_contract"),
        )
    )
    reach = (
        join_dimension(sessions, campaign_manufacturers, "campaign")
        .groupBy("manufacturer")
        .agg(F.count_distinct("session_key").alias("unique_sessions"))
    )
    return fulfilment.join(reach, "manufacturer", "left").fillna({"unique_sessions": 0})


def top_shortfalls(
    hits: DataFrame,
    targets: DataFrame,
    categories: DataFrame,
    month: Period,
    top_n: int,
) -> DataFrame:
    """Return the ``top_n`` campaigns per category by session shortfall against the monthly target.

    Spark applies the rank limit within each task before the shuffle, so a large category is never
    sent to a single task in full.
    """
    shortfall_window = Window.partitionBy("category").orderBy(
        F.desc("shortfall"), "campaign"
    )
    delivered = count_sessions(
        filter_hits_in_period(hits, month), name="monthly_sessions"
    )
    return (
        targets.join(delivered, "campaign", "left")
        .fillna({"monthly_sessions": 0})
        .withColumn("shortfall", F.col("target") - F.col("monthly_sessions"))
        .filter(F.col("target") > F.col("monthly_sessions"))
        .join(categories, "campaign")
        .withColumn("place", F.row_number().over(shortfall_window))
        .filter(F.col("place") <= top_n)
        .select(
            "category", "place", "campaign", "target", "monthly_sessions", "shortfall"
        )
    )
