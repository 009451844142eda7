"""Data quality jobs that detect input problems before they affect reports or billing."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from pacekeeper.functions.dates import Period
from pacekeeper.models.categories import suggest_categories
from pacekeeper.operators import audits, delivery, name_matching
from pacekeeper.plans.defaults import REPORT_DATE
from pacekeeper.sources.warehouse import Source, Warehouse

CONFIGURATION_TABLES = (
    "custom_targets",
    "excluded_campaigns",
    "maxed_out",
    "campaign_notes",
)


def _load_config_tables(tables: Warehouse) -> list[DataFrame]:
    tables.check(*CONFIGURATION_TABLES)
    return [tables.table(name) for name in CONFIGURATION_TABLES]


def input_quality_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the data quality failures in the log and forecasts that would distort a report."""
    tables = Warehouse.at(spark, source)
    return audits.check_input_quality(
        tables.campaign_hits, tables.monitor_output, tables.audience
    )


def monitor_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find campaigns with conflicting forecast rows, which fan out into extra report rows."""
    return audits.find_monitor_conflicts(Warehouse.at(spark, source).monitor_output)


def campaign_coverage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find campaigns that the report silently omits, and stale configuration entries."""
    tables = Warehouse.at(spark, source)
    return audits.find_coverage_gaps(
        tables.campaign_hits, tables.monitor_output, _load_config_tables(tables)
    )


def quick_guide_omissions(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """List monitored campaigns missing from the quick guide, with the reason and monthly sessions."""
    tables = Warehouse.at(spark, source)
    session_counts = delivery.session_counts(
        tables.campaign_hits, Period.month_of(report_date)
    )
    return audits.find_guide_omissions(
        tables.monitor_output, session_counts, tables.excluded_campaigns
    )


def campaign_name_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Fuzzy-match misspelled names in the log or configuration to monitored campaigns."""
    tables = Warehouse.at(spark, source)
    name_sources = [tables.campaign_hits, *_load_config_tables(tables)]
    return name_matching.suggest_names(tables.monitor_output, name_sources)


def category_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each campaign's therapeutic category, to help fix rows that category filters miss."""
    tables = Warehouse.at(spark, source)
    return suggest_categories(
        tables.monitor_output, tables.campaign_hits, tables.campaign_labels
    )


def delivered_count_reconciliation(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Reconcile the upstream monitor's month-to-date counts with the engagement log."""
    tables = Warehouse.at(spark, source)
    return audits.reconcile_delivered_counts(
        tables.monitor_output, tables.campaign_hits, report_date
    )


def late_hit_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Find closed months that gained sessions from late-arriving hits loaded after month end."""
    return audits.find_restated_months(Warehouse.at(spark, source).campaign_hits)


def suspect_sessions(
    spark: SparkSession, source: Source, min_campaigns: int = 10, max_hours: int = 24
) -> DataFrame:
    """Find likely kiosk or bot sessions, which inflate the delivery of many campaigns."""
    hits = Warehouse.at(spark, source).campaign_hits
    return audits.find_suspect_sessions(hits, min_campaigns, timedelta(hours=max_hours))
