"""Backfill each streaming job by replaying a stored table in micro-batches.

When rerun with the same ``output``, a job resumes from its checkpoint and processes the rows
added to the table since the last run. To run a job continuously on incoming files instead, pass
a stream from ``streaming.inputs.read_table_stream`` to the job's ``start`` method.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pacekeeper.cluster.scratch import resolve_output_dir
from pacekeeper.functions.dates import Period
from pacekeeper.operators import campaigns
from pacekeeper.plans.defaults import REPORT_DATE
from pacekeeper.sources.warehouse import Source, Warehouse
from pacekeeper.streaming.category_windows import CategoryWindows
from pacekeeper.streaming.control_exposure import ControlExposure
from pacekeeper.streaming.feeds import BillableSessions, GeoRuleFeed, LatestForecasts
from pacekeeper.streaming.inputs import replay_as_stream
from pacekeeper.streaming.job import StreamJob
from pacekeeper.streaming.member_visits import MemberVisits
from pacekeeper.streaming.progress import LiveQuickGuide, PacingProgress
from pacekeeper.streaming.target_alerts import TargetAlerts

BATCHES = 2


def _replay_table(
    job: StreamJob, source: Source, table_name: str, batches: int
) -> DataFrame:
    return job.catch_up(replay_as_stream(source, table_name, job.folder, batches))


def stream_quick_guide(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    report_date: date = REPORT_DATE,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally update the quick guide and its throttle proposals from the hit stream."""
    output_dir = resolve_output_dir(spark, output, "live-guide")
    job = LiveQuickGuide(
        output_dir, Warehouse.at(spark, source), Period.month_of(report_date)
    )
    return _replay_table(job, source, "campaign_hits", batches)


def stream_pacing_progress(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    report_date: date = REPORT_DATE,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally update each campaign's contract and monthly progress from the hit stream."""
    output_dir = resolve_output_dir(spark, output, "pacing-progress")
    job = PacingProgress(
        output_dir, Warehouse.at(spark, source), Period.month_of(report_date)
    )
    return _replay_table(job, source, "campaign_hits", batches)


def stream_target_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    report_date: date = REPORT_DATE,
    batches: int = BATCHES,
) -> DataFrame:
    """Emit an alert when a campaign reaches its monthly target so that it can be paused."""
    tables = Warehouse.at(spark, source)
    output_dir = resolve_output_dir(spark, output, "target-alerts")
    targets_df = campaigns.get_monthly_targets(
        tables.monitor_output, tables.custom_targets
    )
    job = TargetAlerts(output_dir, targets_df, Period.month_of(report_date))
    return _replay_table(job, source, "campaign_hits", batches)


def stream_billable_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Deduplicate the hit stream to one row per campaign, session and month."""
    job = BillableSessions(resolve_output_dir(spark, output, "billable-sessions"))
    return _replay_table(job, source, "campaign_hits", batches)


def stream_category_windows(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    hours: int = 10,
    batches: int = BATCHES,
) -> DataFrame:
    """Aggregate delivery per therapeutic category over sliding windows with a one-hour slide."""
    categories_df = campaigns.get_campaign_categories(
        Warehouse.at(spark, source).monitor_output
    )
    job = CategoryWindows(
        resolve_output_dir(spark, output, "category-windows"), categories_df, hours
    )
    return _replay_table(job, source, "campaign_hits", batches)


def stream_member_visits(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pause_minutes: int = 30,
    batches: int = BATCHES,
) -> DataFrame:
    """Sessionize each member's hits into visits to cross-check the portal's session keys."""
    job = MemberVisits(
        resolve_output_dir(spark, output, "member-visits"), pause_minutes
    )
    return _replay_table(job, source, "campaign_hits", batches)


def stream_control_exposure(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    days: int = 35,
    batches: int = BATCHES,
) -> DataFrame:
    """Flag survey control hits from members exposed to the campaign in the preceding ``days``."""
    job = ControlExposure(resolve_output_dir(spark, output, "control-exposure"), days)
    return _replay_table(job, source, "campaign_hits", batches)


def stream_monitor_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert snapshots and corrections to keep the latest forecast per campaign and monitor."""
    job = LatestForecasts(resolve_output_dir(spark, output, "latest-forecasts"))
    return _replay_table(job, source, "monitor_history", batches)


def stream_geo_rules(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Emit a targeting rule or a rejection for each submitted geographic list."""
    job = GeoRuleFeed(resolve_output_dir(spark, output, "geo-rule-feed"))
    return _replay_table(job, source, "geo_lists", batches)
