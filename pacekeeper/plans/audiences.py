"""Jobs that analyze campaign reach and audience overlap."""

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from pacekeeper.cluster.scratch import materialized
from pacekeeper.cluster.tasks import small_tasks
from pacekeeper.functions.dates import Period
from pacekeeper.models import dayparts
from pacekeeper.models.audience_expansion import recommend_members
from pacekeeper.operators import campaigns, competition, delivery, reach
from pacekeeper.plans.defaults import LOG_PERIOD, REPORT_DATE
from pacekeeper.sources.warehouse import Source, Warehouse


def reach_and_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each campaign's reach (distinct members) and frequency (sessions per member)."""
    return reach.compute_reach_and_frequency(Warehouse.at(spark, source).campaign_hits)


def delivery_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each campaign's delivery by the state in its members' addresses."""
    tables = Warehouse.at(spark, source)
    with small_tasks(tables.campaign_hits):
        return materialized(
            reach.count_delivery_by_state(tables.campaign_hits, tables.audience)
        )


def survey_control_contamination(spark: SparkSession, source: Source) -> DataFrame:
    """Count the members of each survey control group who were also exposed to the base campaign."""
    return reach.measure_control_contamination(
        Warehouse.at(spark, source).campaign_hits
    )


def campaign_overlap(
    spark: SparkSession, source: Source, min_shared: int = 3
) -> DataFrame:
    """Find pairs of campaigns that are delivered in the same sessions and so compete for them."""
    return competition.compute_campaign_overlap(
        Warehouse.at(spark, source).campaign_hits, min_shared
    )


def competing_campaign_groups(
    spark: SparkSession,
    source: Source,
    min_shared: int = 3,
    min_overlap: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Group campaigns that share sessions, directly or transitively, and should be paced together."""
    hits = Warehouse.at(spark, source).campaign_hits
    return competition.find_competing_groups(hits, min_shared, min_overlap)


def shared_session_allocation(
    spark: SparkSession,
    source: Source,
    report_date: date = REPORT_DATE,
    passes: int = 10,
) -> DataFrame:
    """Compute admission rates that balance all campaigns when a session can serve only one message.

    Monthly supply is estimated from the last complete month's traffic.
    """
    tables = Warehouse.at(spark, source)
    last_month = Period.month_of(report_date.replace(day=1) - timedelta(days=1))
    supply = delivery.filter_hits_in_period(tables.campaign_hits, last_month)
    targets = campaigns.get_monthly_targets(
        tables.monitor_output, tables.custom_targets
    )
    return competition.allocate_sessions(supply, targets, passes)


def daypart_clusters(
    spark: SparkSession, source: Source, clusters: int = 4, min_sessions: int = 30
) -> DataFrame:
    """Cluster campaigns by hourly delivery profile to show which suit a business-hour monitor."""
    hits = Warehouse.at(spark, source).campaign_hits
    return dayparts.daypart_clusters(hits, clusters, min_sessions)


def audience_expansion(
    spark: SparkSession,
    source: Source,
    report_date: date = REPORT_DATE,
    since: date = LOG_PERIOD.first,
    suggestions: int = 10,
    min_members: int = 20,
) -> DataFrame:
    """Recommend the members each campaign has not reached yet but is most likely to reach."""
    training_period = Period(since, report_date - timedelta(days=1))
    hits = delivery.filter_hits_in_period(
        Warehouse.at(spark, source).campaign_hits, training_period
    )
    with small_tasks(hits):
        return materialized(recommend_members(hits, suggestions, min_members))
