"""Plan the resumption of campaigns that are still paused after the month ends.

The report pauses a campaign that has met its monthly target and makes no proposals for paused
campaigns. Without this step, a paused campaign would stay paused indefinitely.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_dimension
from pacekeeper.cluster.scratch import materialized
from pacekeeper.functions.campaigns import is_subscription, is_survey_control
from pacekeeper.functions.pacing import is_paused
from pacekeeper.operators.campaigns import (
    get_campaign_contracts,
    get_campaign_names,
    anti_join_campaigns,
)
from pacekeeper.operators.changes import (
    ASSIGNMENT_SETTING,
    UNASSIGNED,
    get_latest_changes,
    get_rule_changes,
)
from pacekeeper.operators.delivery import count_sessions
from pacekeeper.operators.proposals import with_datediff

RESUME = "resume"


def get_paced_campaigns(
    monitor_output: DataFrame, excluded_campaigns: DataFrame, maxed_out: DataFrame
) -> DataFrame:
    """Return the monitored campaigns that the report is allowed to pause."""
    subscriptions = monitor_output.filter(is_subscription()).select("campaign")
    exempt_campaigns = subscriptions.union(excluded_campaigns).union(maxed_out)
    return anti_join_campaigns(
        get_campaign_names(monitor_output).filter(~is_survey_control()),
        exempt_campaigns,
    )


def get_active_pauses(changes: DataFrame) -> DataFrame:
    """Return campaigns whose latest rule is a pause, with its start time and the preceding rule.

    Consecutive pause rules count as one pause. ``restored_rule`` is the latest non-pause rule;
    ``restored_ts`` is null if there is none.
    """
    rule_changes = materialized(
        with_datediff(get_rule_changes(changes), "new_value").drop(
            "datediff", "datediff_kind"
        )
    )
    is_pause = is_paused(F.col("datediff_value")).eqNullSafe(True)
    last_active_rules = get_latest_changes(rule_changes.filter(~is_pause)).select(
        "campaign",
        F.col("changed_ts").alias("restored_ts"),
        F.col("new_value").alias("restored_rule"),
        F.col("datediff_value").alias("restored_threshold"),
    )
    pauses = rule_changes.filter(is_pause).select("campaign", "changed_ts")
    return (
        join_dimension(
            pauses,
            last_active_rules.select("campaign", "restored_ts"),
            "campaign",
            "left",
        )
        .filter(
            F.col("restored_ts").isNull() | (F.col("changed_ts") > F.col("restored_ts"))
        )
        .groupBy("campaign")
        .agg(F.min("changed_ts").alias("paused_since"))
        .join(last_active_rules, "campaign", "left")
    )


def build_resume_plan(
    campaigns: DataFrame, changes: DataFrame, hits: DataFrame, monitor_output: DataFrame
) -> DataFrame:
    """Return the action and remaining contracted sessions for each paused campaign in ``campaigns``.

    ``resume_action`` is 'ended' if the campaign is unassigned, 'fulfilled' if no sessions remain,
    'review' if there is no rule to restore, and 'resume' otherwise.
    """
    paused = materialized(
        get_active_pauses(changes).join(campaigns, "campaign", "left_semi")
    )
    sessions = hits.select("campaign", "session_key")
    delivered = count_sessions(
        join_dimension(sessions, paused.select("campaign"), "campaign", "left_semi")
    )
    assignments = get_latest_changes(
        changes.filter(F.col("setting") == ASSIGNMENT_SETTING)
    )
    contracted_total = F.col("contracted_total")
    action = (
        F.when(F.col("new_value") == UNASSIGNED, "ended")
        .when(F.col("remaining_sessions") == 0, "fulfilled")
        .when(F.col("restored_ts").isNull(), "review")
        .otherwise(RESUME)
    )
    return (
        paused.join(get_campaign_contracts(monitor_output), "campaign", "left")
        .join(delivered, "campaign", "left")
        .join(assignments.select("campaign", "new_value"), "campaign", "left")
        .withColumn(
            "remaining_sessions",
            contracted_total - F.least(F.zeroifnull("sessions"), contracted_total),
        )
        .withColumn("resume_action", action)
        .drop("restored_ts", "contracted_total", "sessions", "new_value")
    )
