"""Measure how analysts responded to the report's proposals and the cost of delayed pauses."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_dimension
from pacekeeper.cluster.scratch import materialized
from pacekeeper.cluster.timeline import with_running_aggregate
from pacekeeper.functions.campaigns import is_survey_control
from pacekeeper.functions.dates import (
    HOUR,
    Period,
    datekey_to_date,
    epoch_micros,
    timestamp_ntz_literal,
)
from pacekeeper.functions.pacing import is_paused
from pacekeeper.operators.changes import (
    get_latest_changes,
    get_rule_changes,
    build_rule_versions,
)
from pacekeeper.operators.delivery import filter_countable_hits, filter_hits_in_period
from pacekeeper.operators.proposals import with_datediff


def measure_proposal_uptake(
    proposals: DataFrame,
    changes: DataFrame,
    run_time: datetime,
    response_window: timedelta,
) -> DataFrame:
    """Compare each proposal with the campaign's latest threshold set within ``response_window``.

    The ``outcome`` is 'ignored' if there was no edit or the threshold is unchanged, 'unreadable' if
    the new rule has no single threshold, 'applied' if it equals the proposal rounded up or down or
    both are pauses, 'followed' if it moved in the proposed direction, and otherwise 'overruled'.
    """
    in_window = F.col("changed_ts").between(
        timestamp_ntz_literal(run_time),
        timestamp_ntz_literal(run_time + response_window),
    )
    edits = with_datediff(
        get_latest_changes(get_rule_changes(changes.filter(in_window))), "new_value"
    ).select("campaign", "changed_ts", F.col("datediff_value").alias("new_threshold"))
    old = F.col("datediff_value")
    proposed = F.col("proposed_datediff")
    new = F.col("new_threshold")
    outcome = (
        F.when(F.col("changed_ts").isNull() | (new == old), "ignored")
        .when(new.isNull(), "unreadable")
        .when(
            (F.abs(new - proposed) < 1) | (is_paused(new) & is_paused(proposed)),
            "applied",
        )
        .when((new - old) * (proposed - old) > 0, "followed")
        .otherwise("overruled")
    )
    return (
        proposals.filter(proposed.isNotNull() & ~proposed.eqNullSafe(old))
        .select("campaign", old, proposed)
        .distinct()
        .join(edits, "campaign", "left")
        .withColumn("outcome", outcome)
    )


def measure_pause_latency(
    hits: DataFrame, changes: DataFrame, targets: DataFrame, month: Period
) -> DataFrame:
    """Return when each campaign reached its monthly target and the delay until it was paused.

    The status comes from the rule in effect: 'already paused', 'paused' in that month, 'paused
    later' or 'never paused'. ``surplus_sessions`` counts the month's sessions above the target up
    to the pause. Control groups are excluded because they are meant to keep running.
    """
    eligible_targets = materialized(
        targets.filter((F.col("target") > 0) & ~is_survey_control())
    )
    times_at_target = materialized(
        _find_times_at_target(filter_hits_in_period(hits, month), eligible_targets)
    )
    first_reached = times_at_target.groupBy("campaign", "target").agg(
        F.min("began_ts").alias("reached_ts")
    )
    first_reached = materialized(first_reached)
    reached_ts = F.col("reached_ts")
    paused_ts = F.col("paused_ts")
    pauses = build_rule_versions(changes).filter(is_paused(F.col("datediff_value")))
    first_pauses = materialized(
        join_dimension(pauses, first_reached, "campaign")
        .filter(F.col("valid_to").isNull() | (F.col("valid_to") > reached_ts))
        .groupBy("campaign")
        .agg(F.min("valid_from").alias("paused_ts"))
    )
    surpluses = (
        join_dimension(times_at_target, first_pauses, "campaign", "left")
        .filter(paused_ts.isNull() | (F.col("began_ts") < paused_ts))
        .groupBy("campaign")
        .agg(F.max(F.col("sessions") - F.col("target")).alias("surplus_sessions"))
    )
    status = (
        F.when(paused_ts.isNull(), "never paused")
        .when(paused_ts <= reached_ts, "already paused")
        .when(F.to_date(paused_ts) <= month.last, "paused")
        .otherwise("paused later")
    )
    latency_micros = F.greatest(
        epoch_micros("paused_ts") - epoch_micros("reached_ts"), F.lit(0)
    )
    return (
        first_reached.join(first_pauses, "campaign", "left")
        .withColumn("pause_status", status)
        .withColumn(
            "hours_to_pause", F.when(paused_ts.isNotNull(), latency_micros / HOUR)
        )
        .join(surpluses, "campaign", "left")
        .fillna({"surplus_sessions": 0})
    )


def _find_times_at_target(hits: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the session start times at which the running session count is at or above the target.

    A hit with no timestamp defaults to the start of its day.
    """
    hit_ts = F.coalesce("hit_ts", datekey_to_date().cast("timestamp_ntz"))
    session_starts = materialized(
        filter_countable_hits(hits)
        .groupBy("campaign", "session_key")
        .agg(F.min(hit_ts).alias("began_ts"))
        .groupBy("campaign", "began_ts")
        .count()
    )
    running_totals = with_running_aggregate(
        join_dimension(session_starts, targets, "campaign"),
        "sessions",
        F.sum,
        F.col("count"),
        keys=["campaign"],
        position=epoch_micros("began_ts"),
    )
    return running_totals.filter(F.col("sessions") >= F.col("target"))
