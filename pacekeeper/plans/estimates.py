"""Approximate jobs that use sketches, sampling and hashing for speed, with a small, known error."""

from collections.abc import Collection
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import bloom_prefilter
from pacekeeper.cluster.scratch import materialized, resolve_output_dir
from pacekeeper.cluster.tasks import small_tasks
from pacekeeper.functions.dates import Period
from pacekeeper.operators import campaigns, delivery, estimates
from pacekeeper.operators.similar_audiences import find_similar_audiences
from pacekeeper.plans.defaults import REPORT_DATE
from pacekeeper.sources.growth import compute_fingerprints
from pacekeeper.sources.tables import PeriodTable
from pacekeeper.sources.warehouse import Source, Warehouse


def approx_campaign_sessions(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Estimate lifetime and monthly sessions per monitored campaign, for dashboards."""
    tables = Warehouse.at(spark, source)
    approx_counts = estimates.estimate_sessions(
        tables.campaign_hits, Period.month_of(report_date)
    )
    with small_tasks(tables.campaign_hits):
        approx_counts = materialized(approx_counts)
    prefiltered = bloom_prefilter(
        approx_counts, tables.monitor_output.select("campaign")
    )
    return campaigns.semi_join_campaigns(prefiltered, tables.monitor_output)


def approx_manufacturer_reach(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rebuild: Collection[int] = (),
) -> DataFrame:
    """Estimate distinct members per manufacturer and month from stored daily sketches.

    A month's sketches are rebuilt if its hits have changed, and retained if the month is no longer
    in the log. If ``rebuild`` lists months (yyyyMM), only those months are overwritten.
    """
    tables = Warehouse.at(spark, source)
    hits = tables.campaign_hits.select("campaign", "datekey", "member_id")

    def build_sketches(months: list[int]) -> DataFrame:
        in_month_range = F.col("datekey").between(
            months[0] * 100, months[-1] * 100 + 99
        )
        return estimates.build_daily_member_sketches(hits.filter(in_month_range))

    schema = "campaign string, datekey int, members binary, month_key int"
    sketches = PeriodTable(
        resolve_output_dir(spark, output, "member-sketches"), schema, "month_key"
    )
    sketches.refresh(
        compute_fingerprints(delivery.filter_dated_hits(hits), F.col("month_key")),
        build_sketches,
        rebuild,
    )
    manufacturers = campaigns.get_campaign_manufacturers(tables.campaign_labels)
    return estimates.estimate_manufacturer_reach(sketches.read(), manufacturers)


def approx_load_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate load lag percentiles for each day's hits, to show when counts become reliable."""
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    return estimates.compute_load_lag(
        Warehouse.at(spark, source).campaign_hits, quantiles
    )


def approx_similar_audiences(
    spark: SparkSession, source: Source, min_similarity: Fraction = Fraction(3, 10)
) -> DataFrame:
    """Find campaign pairs with high audience overlap; rare false negatives are possible."""
    return find_similar_audiences(
        Warehouse.at(spark, source).campaign_hits, min_similarity
    )


def session_audit_sample(
    spark: SparkSession,
    source: Source,
    report_date: date = REPORT_DATE,
    size: int = 25,
    seed: int = 1,
) -> DataFrame:
    """Draw a reproducible random sample of each campaign's sessions in the month, for auditing."""
    hits = delivery.filter_hits_in_period(
        Warehouse.at(spark, source).campaign_hits, Period.month_of(report_date)
    )
    return estimates.sample_sessions(hits, size, seed)
