"""Jobs that report current throttles, propose changes and measure their effect on delivery."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.cluster.scratch import materialized, resolve_output_dir
from pacekeeper.functions.dates import Period, timestamp_ntz_literal
from pacekeeper.functions.pacing import DEFAULT_POLICY, PacingPolicy
from pacekeeper.models.throttle_response import fit_throttle_response
from pacekeeper.operators import (
    campaigns,
    changes,
    follow_up,
    hindsight,
    proposals,
    resumption,
    throttle_rules,
)
from pacekeeper.plans.defaults import MONTH_START, REPORT_DATE, RUN_TIME
from pacekeeper.report import PacingReport
from pacekeeper.sources.tables import SnapshotTable
from pacekeeper.sources.warehouse import Source, Warehouse


def current_throttles(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the throttle threshold from each forecast's rule text and classify the match."""
    throttles_df = proposals.with_datediff(Warehouse.at(spark, source).monitor_output)
    return throttles_df.select(
        "campaign", "monitor_name", "datediff", "datediff_value", "datediff_kind"
    )


def throttle_proposals(
    spark: SparkSession,
    source: Source,
    report_date: date = REPORT_DATE,
    policy: PacingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each proposal's inputs and its raw, restricted and final values for traceability."""
    report = PacingReport.of(Warehouse.at(spark, source), report_date, policy=policy)
    return report.proposals().select(
        "campaign",
        "datediff_value",
        "datediff_kind",
        "projected_pct",
        "mtd_pct",
        "raw_proposal",
        "restricted_proposal",
        "proposed_datediff",
    )


def throttle_rule_rewrite(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Write a change set of rule texts rewritten to apply the report's proposals."""
    report = PacingReport.of(Warehouse.at(spark, source), report_date)
    change_set = SnapshotTable(resolve_output_dir(spark, output, "rule-edits"))
    return change_set.replace(proposals.rule_edits(report.proposals()))


def pacing_action_summary(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Summarize the day's proposed actions (pause, tighten, loosen or keep) per analyst group."""
    tables = Warehouse.at(spark, source)
    report = PacingReport.of(tables, report_date)
    return proposals.summarize_actions(report.proposals(), tables.category_groups)


def report_run_diff(
    spark: SparkSession,
    source: Source,
    report_date: date = REPORT_DATE,
    days_later: int = 7,
) -> DataFrame:
    """Return the proposals added or removed after loading ``days_later`` more days of hits."""
    tables = Warehouse.at(spark, source)
    before_df, after_df = (
        _report_as_of(
            tables, report_date, report_date + timedelta(offset_days)
        ).proposals()
        for offset_days in (0, days_later)
    )
    return proposals.diff_proposals(before_df, after_df)


def proposal_uptake(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME, days: int = 7
) -> DataFrame:
    """Classify a past run's proposals as applied, followed, overruled or ignored by analysts."""
    tables = Warehouse.at(spark, source)
    proposals_df = _report_as_of(tables, run_time.date(), run_time).proposals()
    return follow_up.measure_proposal_uptake(
        proposals_df, tables.campaign_changes, run_time, timedelta(days)
    )


def _report_as_of(
    tables: Warehouse, report_date: date, cutoff: date | datetime
) -> PacingReport:
    """Build a point-in-time report for the month using only hits loaded before ``cutoff``."""
    loaded_hits_df = tables.campaign_hits.filter(
        F.col("loaded_ts") < timestamp_ntz_literal(cutoff)
    )
    return PacingReport.of(
        tables.with_tables(campaign_hits=loaded_hits_df), report_date
    )


def pause_latency(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Measure how long campaigns ran after meeting their monthly target, and the overdelivery."""
    tables = Warehouse.at(spark, source)
    targets_df = campaigns.get_monthly_targets(
        tables.monitor_output, tables.custom_targets
    )
    month = Period.month_of(report_date)
    return follow_up.measure_pause_latency(
        tables.campaign_hits, tables.campaign_changes, targets_df, month
    )


def month_start_resume(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_time: datetime = MONTH_START,
) -> DataFrame:
    """List paused campaigns, which the report never resumes, and write rules to resume delivery."""
    tables = Warehouse.at(spark, source)
    cutoff = timestamp_ntz_literal(run_time)
    monitor_df = tables.monitor_output
    resume_plan_df = materialized(
        resumption.build_resume_plan(
            resumption.get_paced_campaigns(
                monitor_df, tables.excluded_campaigns, tables.maxed_out
            ),
            tables.campaign_changes.filter(F.col("changed_ts") < cutoff),
            tables.campaign_hits.filter(F.col("loaded_ts") < cutoff),
            monitor_df,
        )
    )
    resumed_df = resume_plan_df.filter(F.col("resume_action") == resumption.RESUME)
    change_set = SnapshotTable(resolve_output_dir(spark, output, "resumed-rules"))
    change_set.replace(
        resumed_df.select("campaign", "restored_rule", "restored_threshold")
    )
    return resume_plan_df


def proposal_outcome_replay(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Backtest each campaign's month-end delivery under its proposed pause or tighter throttle."""
    tables = Warehouse.at(spark, source)
    return hindsight.replay_proposals(
        PacingReport.of(tables, report_date).proposals(),
        campaigns.get_monthly_targets(tables.monitor_output, tables.custom_targets),
        tables.campaign_hits,
        tables.audience,
        report_date,
    )


def throttle_rule_lint(spark: SparkSession, source: Source) -> DataFrame:
    """Flag campaigns whose proposals need review because the formula misparses their rule text."""
    return throttle_rules.lint_rules(Warehouse.at(spark, source).monitor_output)


def throttle_admitted_audience(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute the actual audience share each throttle clause admits, based on birth dates."""
    tables = Warehouse.at(spark, source)
    return throttle_rules.count_admitted_audience(
        tables.monitor_output, tables.audience, report_date
    )


def throttle_compliance(spark: SparkSession, source: Source) -> DataFrame:
    """Count hits per campaign that the throttle in effect at hit time should have blocked."""
    tables = Warehouse.at(spark, source)
    return changes.check_throttle_compliance(
        tables.campaign_hits, tables.campaign_changes, tables.audience
    )


def throttle_change_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Compare delivery in the week before and the week after each threshold change."""
    tables = Warehouse.at(spark, source)
    return changes.measure_change_effects(tables.campaign_changes, tables.campaign_hits)


def throttle_response_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit delivery against the admitted audience share; the pacing formula assumes a slope of 1."""
    return fit_throttle_response(throttle_change_effect(spark, source))


def campaign_last_update(
    spark: SparkSession, source: Source, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the time and details of each campaign's latest change, and its delivery since."""
    tables = Warehouse.at(spark, source)
    return changes.get_last_updates(
        tables.campaign_changes, tables.campaign_hits, report_date
    )
