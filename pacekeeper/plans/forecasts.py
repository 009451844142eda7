"""Jobs that forecast delivery or evaluate the upstream monitors' forecasts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pacekeeper.models import month_end
from pacekeeper.operators import campaigns, monitor_quality, projections
from pacekeeper.plans.defaults import REPORT_DATE, RUN_TIME
from pacekeeper.sources.schemas import TABLES
from pacekeeper.sources.warehouse import Source, Warehouse


def five_week_projection(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Project month-end delivery per campaign from five-week weekday averages, as a cross-check."""
    tables = Warehouse.at(spark, source)
    targets = campaigns.get_monthly_targets(
        tables.monitor_output, tables.custom_targets
    )
    return projections.compute_five_week_projection(
        tables.campaign_hits, targets, report_date
    )


def business_hour_pace(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compare each campaign's last ten business hours to the same hours in the prior five weeks."""
    tables = Warehouse.at(spark, source)
    monitored_campaigns = campaigns.get_campaign_names(tables.monitor_output)
    return projections.compute_business_hour_pace(
        tables.campaign_hits, monitored_campaigns, run_time
    )


def upstream_monitor_rebuild(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Recompute both monitors' projections and statuses from the hit log.

    The result has the columns of ``monitor_output`` and can replace it in any report via
    ``Warehouse.with_tables``. It does not depend on any upstream projection, status or count.
    """
    tables = Warehouse.at(spark, source)
    settings = projections.get_campaign_settings(
        tables.monitor_output, tables.monitor_history, tables.campaign_changes, run_time
    )
    forecasts = projections.rebuild_monitors(tables.campaign_hits, settings, run_time)
    return forecasts.select(*TABLES["monitor_output"])


def monitor_accuracy_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest each monitor's projections against actual delivery, by week of the month."""
    tables = Warehouse.at(spark, source)
    return monitor_quality.compute_accuracy_by_week(
        tables.monitor_history, tables.campaign_hits
    )


def monitor_disagreement(spark: SparkSession, source: Source) -> DataFrame:
    """Find campaigns where the two monitors disagree on whether the target will be met."""
    return monitor_quality.find_monitor_disagreements(
        Warehouse.at(spark, source).monitor_output
    )


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count campaign pacing status transitions between consecutive snapshots."""
    return monitor_quality.count_status_transitions(
        Warehouse.at(spark, source).monitor_history
    )


def month_end_forecast(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Predict each campaign's month-end sessions with a model fitted on closed months."""
    return month_end.forecast_month_end(
        Warehouse.at(spark, source).campaign_hits, report_date
    )


def underdelivery_risk(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Estimate each campaign's probability of missing its monthly target, as an early warning."""
    tables = Warehouse.at(spark, source)
    return month_end.underdelivery_risk(
        tables.monitor_history, tables.campaign_hits, report_date
    )
