"""The pacing report: four tables showing analysts which throttles to adjust and by how much."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.folders import HadoopDirectory
from pacekeeper.cluster.joins import fits_broadcast
from pacekeeper.cluster.resources import run_concurrently
from pacekeeper.cluster.scratch import materialized
from pacekeeper.functions.campaigns import SEVEN_DAY_MONITOR, TEN_HOUR_MONITOR
from pacekeeper.functions.dates import Period
from pacekeeper.functions.pacing import DEFAULT_POLICY, PacingPolicy
from pacekeeper.operators import delivery, monitoring, reports
from pacekeeper.operators.campaigns import semi_join_campaigns, count_rows_per_campaign
from pacekeeper.operators.proposals import propose_throttles, with_progress
from pacekeeper.sources.report_queries import ReportQueries
from pacekeeper.sources.runs import ReportRun
from pacekeeper.sources.warehouse import Warehouse

# Input tables required by every report, and the additional ones required by the quick guide.
COMMON_INPUTS = (
    "campaign_hits",
    "monitor_output",
    "custom_targets",
    "excluded_campaigns",
)
GUIDE_INPUTS = ("maxed_out", "campaign_labels", "campaign_notes")


@dataclass(frozen=True)
class PacingReport:
    """The report's tables as unordered DataFrames, all derived from forecasts and session counts.

    The counts are the only data needed from the engagement log, since they also identify which
    campaigns have ever delivered. Each table references them once, so it scans the log only once.
    """

    tables: Warehouse
    forecasts: DataFrame
    counts: DataFrame
    policy: PacingPolicy = DEFAULT_POLICY

    @classmethod
    def of(
        cls,
        tables: Warehouse,
        report_date: date,
        category: str | None = None,
        policy: PacingPolicy = DEFAULT_POLICY,
    ) -> PacingReport:
        """Build the report for the full calendar month containing ``report_date``."""
        tables.check(*COMMON_INPUTS)
        counts = delivery.session_counts(
            tables.campaign_hits, Period.month_of(report_date)
        )
        forecasts = cls.forecasts_of(tables, category)
        # Every join that can't broadcast the forecasts rescans them to detect skewed campaigns.
        if not fits_broadcast(tables.monitor_output):
            forecasts = materialized(forecasts)
        return cls(tables, forecasts, counts, policy)

    @staticmethod
    def forecasts_of(tables: Warehouse, category: str | None = None) -> DataFrame:
        """Return the reportable forecasts, optionally filtered to a category or the 'cm' group."""
        forecasts = monitoring.select_forecasts(
            monitoring.filter_campaign_level(tables.monitor_output)
        )
        if monitoring.is_report_group(category):
            filtered_forecasts = monitoring.filter_by_group(
                forecasts, tables.category_groups, category
            )
        else:
            filtered_forecasts = monitoring.filter_by_category(forecasts, category)
        return monitoring.get_reportable_forecasts(
            filtered_forecasts, tables.custom_targets, tables.excluded_campaigns
        )

    def frozen(self) -> PacingReport:
        """Return a copy with materialized forecasts and counts.

        This keeps the report's tables consistent and avoids recomputing their shared inputs.
        """
        inputs = [self.forecasts, self.counts]
        forecasts, counts = run_concurrently(self.tables.spark, materialized, inputs)
        return replace(self, forecasts=forecasts, counts=counts)

    def projection(self, monitor_name: str) -> DataFrame:
        """Return one monitor's forecasts for the campaigns that have delivered."""
        forecasts = monitoring.filter_by_monitor(self.forecasts, monitor_name)
        return semi_join_campaigns(
            forecasts, self.counts, count_rows_per_campaign(forecasts)
        )

    def campaign_totals(self) -> DataFrame:
        """Return each campaign's progress against its contract and monthly target."""
        return delivery.campaign_totals(self.forecasts, self.counts)

    def progress(self) -> DataFrame:
        """Return the ten-hour monitor's forecasts joined with campaign progress."""
        ten_hour_forecasts = monitoring.filter_by_monitor(
            self.forecasts, TEN_HOUR_MONITOR
        )
        return with_progress(ten_hour_forecasts, self.campaign_totals(), self._terms)

    def proposals(self) -> DataFrame:
        """Return ``progress`` with the current throttle and each stage of the proposed throttle."""
        return propose_throttles(
            self.progress(), self.tables.maxed_out, self.policy, self._sizes
        )

    def quick_guide(self) -> DataFrame:
        """Return the proposals with the manufacturer to notify and the analyst's note."""
        self.tables.check(*GUIDE_INPUTS)
        noted_df = reports.with_note(
            self.proposals(), self.tables.campaign_notes, self._sizes
        )
        # Hash the full row so that rows differing only in dropped columns still spread across tasks.
        row_hash = F.xxhash64(*noted_df.columns).alias("lot")
        display_df = noted_df.select(
            *sorted(reports.QUICK_GUIDE.headers.keys() & noted_df.columns), row_hash
        )
        labelled_df = reports.with_manufacturer(
            display_df, self.tables.campaign_labels, self._sizes
        )
        return reports.QUICK_GUIDE.select(labelled_df)

    def by_title(self) -> dict[str, DataFrame]:
        """Return the four tables that a run publishes, keyed by title."""
        return {
            reports.QUICK_GUIDE.title: self.quick_guide(),
            reports.TEN_HOUR_PROJECTION.title: self.projection(TEN_HOUR_MONITOR),
            reports.SEVEN_DAY_PROJECTION.title: self.projection(SEVEN_DAY_MONITOR),
            reports.CAMPAIGN_TOTALS.title: self.campaign_totals(),
        }

    @cached_property
    def _terms(self) -> DataFrame:
        return delivery.estimate_term_counts(self.forecasts)

    @cached_property
    def _sizes(self) -> DataFrame:
        """Estimate each campaign's row ``count`` in ``progress`` without scanning the log."""
        return self._terms.selectExpr("campaign", "forecasts * count as count")


def publish_report(
    tables: Warehouse,
    output_dir: HadoopDirectory,
    run_time: datetime,
    *,
    category: str | None = None,
    group: bool = False,
    policy: PacingPolicy = DEFAULT_POLICY,
    with_csv: bool = False,
    queries: ReportQueries | None = None,
) -> ReportRun:
    """Build the report for the month of ``run_time`` and publish it as one run in ``output_dir``.

    The ``group`` flag selects the analyst group's categories and overrides ``category``. If
    ``queries`` is given, forecast and label filtering and session counting are pushed down to a
    SQL warehouse, and ``tables`` only needs to contain the analysts' configuration.
    """
    if group or monitoring.is_report_group(category):
        category = monitoring.REPORT_GROUP

    def build_tables() -> dict[str, DataFrame]:
        month = Period.month_of(run_time.date())
        if queries:
            inputs = queries.beside(tables)
            counts = queries.session_counts(tables.spark, month)
        else:
            tables.check(*COMMON_INPUTS, *GUIDE_INPUTS)
            inputs = tables
            counts = delivery.session_counts(tables.campaign_hits, month)
        forecasts = PacingReport.forecasts_of(inputs, category)
        return PacingReport(inputs, forecasts, counts, policy).frozen().by_title()

    settings = {"category": category or None, **asdict(policy)}
    return ReportRun(output_dir, run_time).publish(build_tables, settings, with_csv)
