"""Jobs that build individual pacing reports or publish them together as a run."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pacekeeper.cluster.scratch import resolve_output_dir
from pacekeeper.functions.campaigns import SEVEN_DAY_MONITOR, TEN_HOUR_MONITOR
from pacekeeper.functions.pacing import DEFAULT_POLICY, PacingPolicy
from pacekeeper.operators import monitoring, reports
from pacekeeper.operators.campaigns import semi_join_campaigns, count_rows_per_campaign
from pacekeeper.plans import defaults
from pacekeeper.plans.defaults import REPORT_DATE
from pacekeeper.report import PacingReport, publish_report
from pacekeeper.sources.warehouse import Source, Warehouse


def monitoring_table(
    spark: SparkSession, source: Source, category: str | None = None
) -> DataFrame:
    """Return all forecasts for campaigns with hits, applying custom targets and exclusions."""
    tables = Warehouse.at(spark, source)
    forecasts = PacingReport.forecasts_of(tables, category)
    row_counts = count_rows_per_campaign(tables.monitor_output)
    return reports.by_campaign(
        semi_join_campaigns(forecasts, tables.campaign_hits, row_counts)
    )


def projection_10_hour(
    spark: SparkSession, source: Source, category: str | None = None
) -> DataFrame:
    """Return the forecasts from the monitor that tracks the last ten business hours."""
    return _build_projection(Warehouse.at(spark, source), TEN_HOUR_MONITOR, category)


def projection_7_day(
    spark: SparkSession, source: Source, category: str | None = None
) -> DataFrame:
    """Return the forecasts from the monitor that tracks the last seven days."""
    return _build_projection(Warehouse.at(spark, source), SEVEN_DAY_MONITOR, category)


def _build_projection(
    tables: Warehouse, monitor_name: str, category: str | None
) -> DataFrame:
    monitor_rows = monitoring.filter_by_monitor(tables.monitor_output, monitor_name)
    return monitoring_table(
        tables.spark, tables.with_tables(monitor_output=monitor_rows), category
    )


def campaign_totals(
    spark: SparkSession,
    source: Source,
    report_date: date = REPORT_DATE,
    category: str | None = None,
) -> DataFrame:
    """Return each campaign's progress toward its contract and monthly target, highest first."""
    report = PacingReport.of(Warehouse.at(spark, source), report_date, category)
    return reports.by_completion(report.campaign_totals())


def quick_guide(
    spark: SparkSession,
    source: Source,
    report_date: date = REPORT_DATE,
    category: str | None = None,
    policy: PacingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each campaign's status, progress, current throttle and proposed throttle."""
    report = PacingReport.of(Warehouse.at(spark, source), report_date, category, policy)
    return reports.by_category(report.quick_guide())


def monitoring_report_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_time: datetime = defaults.RUN_TIME,
    category: str | None = None,
    group: bool = False,
    with_csv: bool = False,
) -> DataFrame:
    """Publish the four reports as one run, and return an index of campaign positions in them."""
    tables = Warehouse.at(spark, source)
    output_dir = resolve_output_dir(spark, output, "reports")
    return publish_report(
        tables, output_dir, run_time, category=category, group=group, with_csv=with_csv
    ).index()


def category_report_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_time: datetime = defaults.CATEGORY_RUN_TIME,
    category: str | None = defaults.CATEGORY,
) -> DataFrame:
    """Publish the four reports for one therapeutic category, and return their quick guide."""
    tables = Warehouse.at(spark, source)
    output_dir = resolve_output_dir(spark, output, "reports")
    run = publish_report(tables, output_dir, run_time, category=category)
    return reports.QUICK_GUIDE.restore(run.read(reports.QUICK_GUIDE))


def group_report_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_time: datetime = defaults.GROUP_RUN_TIME,
) -> DataFrame:
    """Publish the four reports for the analyst group's categories, and return their quick guide."""
    tables = Warehouse.at(spark, source)
    output_dir = resolve_output_dir(spark, output, "reports")
    run = publish_report(tables, output_dir, run_time, group=True)
    return reports.QUICK_GUIDE.restore(run.read(reports.QUICK_GUIDE))
