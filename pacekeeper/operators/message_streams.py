"""Delivery and pacing metrics for the message streams (channels) within a campaign."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekeeper.functions.campaigns import is_subscription, subscription_flag
from pacekeeper.functions.dates import Period
from pacekeeper.functions.numbers import percent_of_goal
from pacekeeper.functions.pacing import DEFAULT_POLICY, PacingPolicy
from pacekeeper.operators import proposals
from pacekeeper.operators.delivery import (
    count_sessions,
    filter_countable_hits,
    filter_hits_in_period,
    session_counts,
)
from pacekeeper.operators.projections import BASELINE_WEEKS

_STREAM_KEY = ["campaign", "stream_name"]


def _get_stream_hits(hits: DataFrame) -> DataFrame:
    return filter_countable_hits(hits).fillna({"stream_name": "unknown"})


def compute_stream_delivery(hits: DataFrame, month: Period) -> DataFrame:
    """Compute each stream's lifetime and monthly sessions and its ``share`` of campaign sessions."""
    stream_hits = _get_stream_hits(hits)
    return (
        session_counts(stream_hits, month, "stream_name")
        .fillna({"monthly_sessions": 0})
        .join(count_sessions(stream_hits), "campaign")
        .withColumn("share", F.col("lifetime_sessions") / F.col("sessions"))
        .drop("sessions")
    )


def compute_stream_pacing(
    hits: DataFrame,
    targets: DataFrame,
    monitor_output: DataFrame,
    maxed_out: DataFrame,
    report_date: date,
    policy: PacingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute a target, projection and throttle proposal for each stream that has ever delivered.

    A stream's target is its month-to-date delivery plus a share of the campaign's remaining target,
    proportional to its delivery over the last five weeks. An inactive stream therefore gets none of
    the remainder. Each stream is projected at its recent daily rate and paced with the
    campaign-level rules, starting from the campaign's tightest throttle. Streams are paused only
    when the campaign has met its own target.
    """
    mtd_period = Period.month_to_date(report_date)
    remaining_period = Period.rest_of_month(report_date)
    baseline_period = Period.weeks_before(report_date, BASELINE_WEEKS)
    periods = {"mtd_sessions": mtd_period, "recent_sessions": baseline_period}
    streams = (
        _get_stream_hits(hits)
        .groupBy(*_STREAM_KEY, "session_key")
        .agg(
            *(F.bool_or(period.holds()).alias(name) for name, period in periods.items())
        )
        .groupBy(*_STREAM_KEY)
        .agg(*(F.count_if(name).alias(name) for name in periods))
    )
    delivered = count_sessions(
        filter_hits_in_period(hits, mtd_period), name="delivered"
    )
    campaigns = targets.join(delivered, "campaign", "left").fillna({"delivered": 0})

    mtd = F.col("mtd_sessions")
    recent = F.col("recent_sessions")
    target = F.col("target")
    remaining_target = F.greatest(target.cast("double") - F.col("delivered"), F.lit(0))
    recent_total = F.greatest(
        F.sum(recent).over(Window.partitionBy("campaign")), F.lit(1)
    )
    progress = (
        streams.join(
            campaigns.join(_get_current_settings(monitor_output), "campaign"),
            "campaign",
        )
        .withColumn(
            "stream_target",
            F.when(target > 0, mtd + remaining_target * recent / recent_total),
        )
        .withColumn(
            "projected_sessions",
            mtd + recent * len(remaining_period) / len(baseline_period),
        )
        .withColumn(
            "projected_pct", percent_of_goal("projected_sessions", "stream_target")
        )
        .withColumn("mtd_pct", percent_of_goal("delivered", "target"))
    )
    restricted = proposals.with_restricted_proposal(
        proposals.with_raw_proposal(progress, policy), policy
    )
    forecast_counts = monitor_output.groupBy("campaign").count()
    return proposals.with_exemptions(
        restricted, maxed_out, key_counts=forecast_counts
    ).select(
        *_STREAM_KEY,
        *periods,
        "stream_target",
        "projected_sessions",
        "projected_pct",
        "datediff_value",
        "proposed_datediff",
    )


def _get_current_settings(monitor_output: DataFrame) -> DataFrame:
    """Return each campaign's tightest throttle and whether any row flags it as a subscription."""
    return (
        proposals.with_datediff(monitor_output.withColumn("flag", subscription_flag()))
        .groupBy("campaign")
        .agg(
            F.max(F.struct("datediff_value", "datediff_kind")).alias("throttle"),
            F.bool_or(is_subscription("flag"))
            .cast("string")
            .alias("subscription_program"),
        )
        .select("campaign", "throttle.*", "subscription_program")
    )
