"""Jobs that convert geographic lists into targeting rules and measure their audiences."""

from datetime import date, datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.cluster.scratch import resolve_output_dir
from pacekeeper.functions.campaigns import TEN_HOUR_MONITOR
from pacekeeper.functions.pacing import DEFAULT_POLICY, PacingPolicy
from pacekeeper.operators import geo_audience, geo_lists, geo_similarity, geo_widening
from pacekeeper.operators.campaigns import semi_join_campaigns
from pacekeeper.operators.monitoring import filter_by_monitor
from pacekeeper.operators.proposals import with_datediff, with_raw_proposal
from pacekeeper.plans.defaults import REPORT_DATE, RUN_TIME
from pacekeeper.report import PacingReport
from pacekeeper.sources.runs import RuleRun
from pacekeeper.sources.tables import SnapshotTable
from pacekeeper.sources.warehouse import Source, Warehouse

NEAR_COPY = Fraction(4, 5)


def geo_rules_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    text_files: bool = False,
) -> DataFrame:
    """Publish a targeting rule for every valid list, writing rejected lists separately."""
    lists = Warehouse.at(spark, source).geo_lists
    run = RuleRun(resolve_output_dir(spark, output, "geo-rules"), run_time)
    run.publish(lists, text_files)
    return run.rules().select("list_id", "rule", F.lit(run.name).alias("run_name"))


def geo_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """Return each invalid list with its first invalid token and a user-facing error message."""
    return geo_lists.rejections(Warehouse.at(spark, source).geo_lists).drop("tokens")


def geo_audience_match(spark: SparkSession, source: Source) -> DataFrame:
    """Return the members matched by each valid list."""
    tables = Warehouse.at(spark, source)
    return geo_audience.match_audience(tables.geo_lists, tables.audience)


def geo_token_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return every token of every list, flagging malformed, duplicate and unmatched tokens."""
    tables = Warehouse.at(spark, source)
    return geo_audience.audit_tokens(tables.geo_lists, tables.audience)


def geo_list_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the audience size of each valid list, for pre-sales planning."""
    tables = Warehouse.at(spark, source)
    return geo_audience.compute_list_reach(tables.geo_lists, tables.audience)


def member_targeting_load(spark: SparkSession, source: Source) -> DataFrame:
    """Count the lists and campaigns targeting each member; untargeted members get 0."""
    tables = Warehouse.at(spark, source)
    return geo_audience.compute_targeting_load(tables.geo_lists, tables.audience)


def out_of_area_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much of each geo-targeted campaign's delivery fell outside its target area."""
    tables = Warehouse.at(spark, source)
    return geo_audience.count_delivery_by_area(
        tables.geo_lists, tables.audience, tables.campaign_hits
    )


def eligible_audience(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count the members each geo-targeted campaign can still reach, given its area and throttle."""
    tables = Warehouse.at(spark, source)
    return geo_audience.count_eligible_audience(
        tables.geo_lists,
        tables.audience,
        tables.monitor_output,
        tables.campaign_hits,
        report_date,
    )


def geo_list_cover(
    spark: SparkSession, source: Source, max_picks: int = 10
) -> DataFrame:
    """Greedily select up to ``max_picks`` lists, each adding the most uncovered members."""
    tables = Warehouse.at(spark, source)
    return geo_audience.select_greedy_cover(
        tables.geo_lists, tables.audience, max_picks
    )


def geo_area_widening(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    policy: PacingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish rules with extra ZIP codes for campaigns that would underdeliver even unthrottled."""
    tables = Warehouse.at(spark, source)
    forecasts = filter_by_monitor(PacingReport.forecasts_of(tables), TEN_HOUR_MONITOR)
    shortfalls = geo_widening.find_shortfalls(
        with_raw_proposal(with_datediff(forecasts), policy)
    )
    shortfalls_with_hits = semi_join_campaigns(shortfalls, tables.campaign_hits)
    rules = geo_widening.widen_areas(
        tables.geo_lists, tables.audience, shortfalls_with_hits
    )
    output_table = SnapshotTable(resolve_output_dir(spark, output, "widened-rules"))
    return output_table.replace(rules.sortWithinPartitions("campaign"))


def geo_similar_lists(
    spark: SparkSession, source: Source, min_similarity: Fraction = NEAR_COPY
) -> DataFrame:
    """Find pairs of duplicate or near-duplicate lists."""
    return geo_similarity.find_similar_lists(
        Warehouse.at(spark, source).geo_lists, min_similarity
    )


def geo_list_families(
    spark: SparkSession, source: Source, min_similarity: Fraction = NEAR_COPY
) -> DataFrame:
    """Group near-duplicate lists into families (connected components) for consolidation."""
    return geo_similarity.find_list_families(
        Warehouse.at(spark, source).geo_lists, min_similarity
    )
