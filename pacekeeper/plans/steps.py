"""Intermediate steps of the pacing report and the rule export, exposed as DataFrames.

Use these to debug a missing campaign or trace how a value was computed: each step applies a
single operator to its full input and returns the result.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.cluster.scratch import resolve_output_dir
from pacekeeper.functions import dates
from pacekeeper.functions.campaigns import TEN_HOUR_MONITOR
from pacekeeper.functions.dates import Period
from pacekeeper.functions.numbers import try_parse_long
from pacekeeper.operators import (
    campaigns,
    delivery,
    geo_lists,
    monitoring,
    proposals,
    reports,
)
from pacekeeper.plans.defaults import CATEGORY, REPORT_DATE, RUN_TIME
from pacekeeper.report import PacingReport, publish_report
from pacekeeper.sources.runs import RuleRun
from pacekeeper.sources.warehouse import Source, Warehouse


def monitor_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Select the thirteen report columns from the unfiltered monitor output."""
    return monitoring.select_forecasts(Warehouse.at(spark, source).monitor_output)


def projection_level_filter(spark: SparkSession, source: Source) -> DataFrame:
    """Filter the monitor output to campaign-level rows, dropping message-stream forecasts."""
    return monitoring.filter_campaign_level(Warehouse.at(spark, source).monitor_output)


def subscription_flag(spark: SparkSession, source: Source) -> DataFrame:
    """Return each monitor row's subscription flag as displayed in the reports."""
    forecasts_df = monitor_projection(spark, source)
    return forecasts_df.select("campaign", "monitor_name", "subscription_program")


def projected_pct(spark: SparkSession, source: Source) -> DataFrame:
    """Return each monitor row's projection as a percentage of its standard target."""
    return monitor_projection(spark, source).select(
        "campaign", "monitor_name", "projected_pct"
    )


def distinct_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the campaign-level forecasts."""
    return monitoring.select_forecasts(
        projection_level_filter(spark, source)
    ).distinct()


def campaigns_with_hits(spark: SparkSession, source: Source) -> DataFrame:
    """Filter forecasts to campaigns with at least one hit."""
    tables = Warehouse.at(spark, source)
    forecasts_df = monitor_projection(spark, tables)
    return campaigns.semi_join_campaigns(
        forecasts_df,
        tables.campaign_hits,
        campaigns.count_rows_per_campaign(forecasts_df),
    )


def exclude_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Drop the forecasts of campaigns excluded by analysts."""
    tables = Warehouse.at(spark, source)
    forecasts_df = monitor_projection(spark, tables)
    excluded_df = tables.excluded_campaigns
    return campaigns.anti_join_campaigns(
        forecasts_df, excluded_df, campaigns.count_rows_per_campaign(forecasts_df)
    )


def target_override(spark: SparkSession, source: Source) -> DataFrame:
    """Return each forecast's monthly target after applying custom targets."""
    return _forecasts_with_custom_targets(spark, source).select(
        "campaign", "monitor_name", "monthly_target"
    )


def reproject_custom_target(spark: SparkSession, source: Source) -> DataFrame:
    """Return each forecast's projected percentage after applying custom targets."""
    return _forecasts_with_custom_targets(spark, source).select(
        "campaign", "monitor_name", "projected_pct"
    )


def _forecasts_with_custom_targets(spark: SparkSession, source: Source) -> DataFrame:
    tables = Warehouse.at(spark, source)
    return monitoring.apply_custom_targets(
        monitor_projection(spark, tables), tables.custom_targets
    )


def category_filter(
    spark: SparkSession, source: Source, category: str = CATEGORY
) -> DataFrame:
    """Filter forecasts by therapeutic category."""
    return monitoring.filter_by_category(monitor_projection(spark, source), category)


def category_group_filter(
    spark: SparkSession, source: Source, group_code: str = monitoring.REPORT_GROUP
) -> DataFrame:
    """Filter forecasts to the categories assigned to an analyst group."""
    tables = Warehouse.at(spark, source)
    forecasts_df = monitor_projection(spark, tables)
    return monitoring.filter_by_group(forecasts_df, tables.category_groups, group_code)


def monitor_slice(
    spark: SparkSession, source: Source, monitor_name: str = TEN_HOUR_MONITOR
) -> DataFrame:
    """Filter forecasts by monitor name."""
    return monitoring.filter_by_monitor(monitor_projection(spark, source), monitor_name)


def sort_by_campaign(spark: SparkSession, source: Source) -> DataFrame:
    """Sort all forecasts by campaign, as in the projection reports."""
    return reports.by_campaign(monitor_projection(spark, source))


def month_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first and last date keys of the reporting month for each date in the hit log."""
    datekeys_df = Warehouse.at(spark, source).campaign_hits.select("datekey").distinct()
    first_datekey, last_datekey = dates.month_bounds("report_date")
    dates_df = datekeys_df.select(dates.datekey_to_date().alias("report_date")).dropna()
    return dates_df.withColumns(
        {"first_datekey": first_datekey, "last_datekey": last_datekey}
    )


def month_hits(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Filter hits to the full calendar month containing ``report_date``."""
    return delivery.filter_hits_in_period(
        Warehouse.at(spark, source).campaign_hits, Period.month_of(report_date)
    )


def monitored_hits(spark: SparkSession, source: Source) -> DataFrame:
    """Filter hits to campaigns present in the monitor output."""
    tables = Warehouse.at(spark, source)
    return delivery.filter_monitored_hits(tables.campaign_hits, tables.monitor_output)


def lifetime_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Count lifetime sessions per monitored campaign."""
    tables = Warehouse.at(spark, source)
    counts_df = delivery.count_sessions(tables.campaign_hits, name="lifetime_sessions")
    return campaigns.semi_join_campaigns(counts_df, tables.monitor_output)


def monthly_sessions(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count sessions in the report month for each monitored campaign with hits that month."""
    tables = Warehouse.at(spark, source)
    hits_df = month_hits(spark, tables, report_date)
    counts_df = delivery.count_sessions(hits_df, name="monthly_sessions")
    return campaigns.semi_join_campaigns(counts_df, tables.monitor_output)


def campaign_targets(spark: SparkSession, source: Source) -> DataFrame:
    """Return the contracted total and monthly target of each reportable forecast."""
    forecasts_df = PacingReport.forecasts_of(Warehouse.at(spark, source))
    return forecasts_df.select("campaign", "contracted_total", "monthly_target")


def contract_month_merge(spark: SparkSession, source: Source) -> DataFrame:
    """Return every combination of contracted total and monthly target per campaign."""
    return delivery.get_contract_terms(campaign_targets(spark, source))


def attach_delivery(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Left join session counts onto contract terms; counts are null for campaigns without hits."""
    report = PacingReport.of(Warehouse.at(spark, source), report_date)
    return delivery.get_contract_terms(report.forecasts, report.counts, "left")


def contract_pct(spark: SparkSession, source: Source) -> DataFrame:
    """Progress on every contract, including those of campaigns that never delivered."""
    progress_df = delivery.with_contract_pct(attach_delivery(spark, source))
    return progress_df.drop("monthly_target", "monthly_sessions").distinct()


def mtd_pct(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Progress on every monthly target, including those of campaigns that never delivered."""
    progress_df = delivery.with_mtd_pct(attach_delivery(spark, source, report_date))
    return progress_df.drop("contracted_total", "lifetime_sessions").distinct()


def sort_by_completion(spark: SparkSession, source: Source) -> DataFrame:
    """Sort contracts by percent complete, as in the totals report."""
    return reports.by_completion(contract_pct(spark, source))


def attach_progress(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Join contract and month-to-date progress onto the quick guide's forecasts."""
    return PacingReport.of(Warehouse.at(spark, source), report_date).progress()


def coerce_numeric(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct datediff display string with its parsed numeric value."""
    datediff_df = proposals.with_datediff(
        Warehouse.at(spark, source).monitor_output
    ).select("datediff")
    return datediff_df.distinct().withColumn(
        "datediff_value", try_parse_long(F.col("datediff"))
    )


def propose_datediff(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the pacing formula's inputs and the resulting raw proposal."""
    proposals_df = PacingReport.of(Warehouse.at(spark, source), report_date).proposals()
    return proposals_df.select(
        "campaign", "datediff_value", "projected_pct", "raw_proposal"
    )


def restrict_datediff(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each proposal before and after it is clamped, set to null or converted to a pause."""
    proposals_df = PacingReport.of(Warehouse.at(spark, source), report_date).proposals()
    return proposals_df.select(
        "campaign", "mtd_pct", "raw_proposal", "restricted_proposal"
    )


def subscription_override(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each proposal before and after exempting subscription and maxed-out campaigns."""
    proposals_df = PacingReport.of(Warehouse.at(spark, source), report_date).proposals()
    return proposals_df.select(
        "campaign", "subscription_program", "restricted_proposal", "proposed_datediff"
    )


def campaign_manufacturers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct manufacturers of each campaign."""
    return campaigns.get_campaign_manufacturers(
        Warehouse.at(spark, source).campaign_labels
    )


def attach_manufacturer(spark: SparkSession, source: Source) -> DataFrame:
    """Join manufacturers onto the ten-hour monitor's campaigns and categories."""
    tables = Warehouse.at(spark, source)
    forecasts_df = monitor_slice(spark, tables).select("campaign", "category")
    return reports.with_manufacturer(forecasts_df, tables.campaign_labels)


def attach_notes(spark: SparkSession, source: Source) -> DataFrame:
    """Join analyst notes onto the ten-hour monitor's campaigns and notes."""
    tables = Warehouse.at(spark, source)
    forecasts_df = monitor_slice(spark, tables).select("campaign", "notes")
    return reports.with_note(forecasts_df, tables.campaign_notes)


def sort_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Sort campaigns and their manufacturers by category, as in the quick guide."""
    return reports.by_category(attach_manufacturer(spark, source))


def report_headers(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the quick guide with its display column headers."""
    report = PacingReport.of(Warehouse.at(spark, source), report_date)
    return reports.QUICK_GUIDE.present(report.quick_guide())


def sink_report_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish a report run with CSV exports and return the campaign totals read back from CSV."""
    tables = Warehouse.at(spark, source)
    output_dir = resolve_output_dir(spark, output, "reports")
    run = publish_report(tables, output_dir, run_time, with_csv=True)
    return reports.CAMPAIGN_TOTALS.restore(run.read_csv(reports.CAMPAIGN_TOTALS))


def geo_tokens(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each geographic list into one row per token."""
    return geo_lists.explode_list_tokens(Warehouse.at(spark, source).geo_lists)


def geo_classify(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each token as a ZIP code, a state code or neither."""
    return geo_lists.with_token_kind(geo_tokens(spark, source))


def geo_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Build the targeting rule for each valid list without publishing it."""
    return geo_lists.rules(Warehouse.at(spark, source).geo_lists).drop("tokens")


def sink_geo_rules(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the targeting rules and return each list's rule or rejection message."""
    lists_df = Warehouse.at(spark, source).geo_lists
    run = RuleRun(resolve_output_dir(spark, output, "geo-rules"), run_time)
    run.publish(lists_df)
    results_df = run.rules().unionByName(run.rejected(), allowMissingColumns=True)
    return results_df.select("list_id", "rule", "message")
