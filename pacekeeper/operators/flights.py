"""Build campaign flights (periods in which a campaign was assigned) and their delivery metrics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.scratch import materialized
from pacekeeper.cluster.timeline import (
    as_of_join,
    get_latest_per_key,
    with_previous_value,
    with_running_aggregate,
)
from pacekeeper.functions.dates import epoch_micros, timestamp_ntz_literal
from pacekeeper.operators.changes import ASSIGNMENT_SETTING, UNASSIGNED

_FLIGHT_KEY = ["campaign", "flight_no"]


def build_campaign_flights(
    changes: DataFrame, hits: DataFrame, report_date: date, idle_timeout: timedelta
) -> DataFrame:
    """Return each flight started before the report date, with its sessions, last hit and status.

    A closed flight is 'ended'. An open flight is 'running' if it had a hit within ``idle_timeout``
    before the report date, 'starting' if it opened within that time, and otherwise 'stalled'.
    """
    cutoff = timestamp_ntz_literal(report_date)
    idle_cutoff = timestamp_ntz_literal(report_date - idle_timeout)
    boundaries = materialized(
        _get_flight_boundaries(changes.filter(F.col("changed_ts") < cutoff))
    )
    is_start = F.col("opens")
    changed_ts = F.col("changed_ts")
    flight_timeline = boundaries.select(
        "campaign",
        changed_ts.alias("hit_ts"),
        F.when(is_start, F.col("flight_no")).alias("flight_no"),
    )
    hits_before_cutoff = hits.filter(F.col("hit_ts") < cutoff).select(
        "campaign", "hit_ts", "session_key"
    )
    flight_delivery = (
        as_of_join(
            hits_before_cutoff,
            flight_timeline,
            "flight_no",
            key="campaign",
            time="hit_ts",
        )
        .groupBy(*_FLIGHT_KEY)
        .agg(
            F.count_distinct("session_key").alias("sessions"),
            F.max("hit_ts").alias("last_hit_ts"),
        )
    )
    status = (
        F.when(F.col("end_ts").isNotNull(), "ended")
        .when(F.col("last_hit_ts") >= idle_cutoff, "running")
        .when(F.col("start_ts") >= idle_cutoff, "starting")
        .otherwise("stalled")
    )
    return (
        boundaries.groupBy(*_FLIGHT_KEY)
        .agg(
            F.min(changed_ts).alias("start_ts"),
            F.max(F.when(~is_start, changed_ts)).alias("end_ts"),
        )
        .join(flight_delivery, _FLIGHT_KEY, "left")
        .fillna({"sessions": 0})
        .withColumn("flight_status", status)
    )


def _get_flight_boundaries(changes: DataFrame) -> DataFrame:
    """Return each edit that ``opens`` or closes a flight, with its number. Drop no-op edits."""
    assignments = changes.filter(F.col("setting") == ASSIGNMENT_SETTING)
    edits = get_latest_per_key(
        assignments, ["campaign", "changed_ts"], ["change_id"]
    ).select(
        "campaign",
        "changed_ts",
        (~F.col("new_value").eqNullSafe(UNASSIGNED)).alias("opens"),
    )
    edits_with_previous = with_previous_value(
        edits, "opens", keys=["campaign"], time="changed_ts"
    )
    boundaries = edits_with_previous.filter(
        F.col("opens") != F.col("previous.opens").eqNullSafe(True)
    )
    numbered_boundaries = with_running_aggregate(
        materialized(boundaries.drop("previous")),
        "flight_no",
        F.sum,
        F.col("opens").cast("int"),
        keys=["campaign"],
        position=epoch_micros("changed_ts"),
    )
    return numbered_boundaries.withColumn("flight_no", F.col("flight_no").cast("int"))
