"""Backtest proposals: backfill them for past days and simulate their effect on delivery."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_dimension
from pacekeeper.cluster.scratch import materialized
from pacekeeper.cluster.timeline import get_latest_per_key
from pacekeeper.functions.campaigns import TEN_HOUR_MONITOR
from pacekeeper.functions.clauses import DEFAULT_MODULUS
from pacekeeper.functions.dates import Period, datekey_to_date, to_month_key
from pacekeeper.functions.numbers import (
    is_finite,
    percent_of_goal,
    report_percent,
    try_parse_long,
)
from pacekeeper.functions.pacing import DEFAULT_POLICY, PacingPolicy, is_paused
from pacekeeper.operators.changes import RULE_SETTING, TARGET_SETTING, is_valid_target
from pacekeeper.operators.delivery import (
    filter_countable_hits,
    filter_dated_hits,
    filter_hits_in_period,
)
from pacekeeper.operators.members import get_birth_dates
from pacekeeper.operators.monitoring import filter_by_monitor
from pacekeeper.operators.proposals import (
    with_datediff,
    with_raw_proposal,
    with_restricted_proposal,
)

# Throttle verdicts for a hit, in precedence order. A session takes the first that any of its hits has.
_VERDICTS = ("kept", "undecided", "blocked")
_KEPT, _UNDECIDED, _BLOCKED = range(len(_VERDICTS))


def replay_proposals(
    proposals: DataFrame,
    targets: DataFrame,
    hits: DataFrame,
    audience: DataFrame,
    report_date: date,
) -> DataFrame:
    """Simulate each campaign's month with its strictest proposal applied from the report date on.

    Only stricter thresholds can be replayed, since hits blocked by a throttle are not logged. A hit
    is undecided if its member's age is unknown.
    """
    stricter_proposals = proposals.filter(
        F.col("proposed_datediff") > F.col("datediff_value")
    )
    threshold = F.floor(F.max("proposed_datediff")).alias("new_threshold")
    throttles = materialized(stricter_proposals.groupBy("campaign").agg(threshold))
    month_hits = filter_countable_hits(
        filter_hits_in_period(hits, Period.month_of(report_date))
    )
    month_hits = month_hits.select("campaign", "session_key", "datekey", "member_id")
    affected_hits = materialized(
        join_dimension(month_hits, throttles, "campaign").distinct()
    )
    age_days = F.datediff(datekey_to_date(), "date_of_birth")
    verdict = (
        F.when(Period.month_to_date(report_date).holds(), _KEPT)
        .when(is_paused(F.col("new_threshold")), _BLOCKED)
        .when(age_days.isNull() | (age_days < 0), _UNDECIDED)
        .when(age_days % DEFAULT_MODULUS >= F.col("new_threshold"), _KEPT)
        .otherwise(_BLOCKED)
    )
    count_conditions = {
        f"{name}_sessions": F.col("verdict") == i for i, name in enumerate(_VERDICTS)
    }
    session_counts = (
        join_dimension(affected_hits, get_birth_dates(audience), "member_id", "left")
        .groupBy("campaign", "session_key")
        .agg(F.min(verdict).alias("verdict"))
        .groupBy("campaign")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    return (
        throttles.join(targets, "campaign")
        .join(session_counts, "campaign", "left")
        .fillna(0, list(count_conditions))
        .withColumn("replayed_pct", percent_of_goal("kept_sessions", "target"))
    )


def backfill_proposals(
    monitor_history: DataFrame,
    hits: DataFrame,
    changes: DataFrame,
    policy: PacingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute a point-in-time proposal per campaign and snapshot day, using data known before that day.

    Edits and sessions are reduced to daily rows per campaign before the union with snapshots, so
    window partitions are bounded by the number of days. Exemptions have no history and don't apply.
    """
    snapshots = filter_by_monitor(monitor_history, TEN_HOUR_MONITOR).dropna(
        subset="campaign"
    )
    daily_snapshots = get_latest_per_key(
        snapshots, ["campaign", "snapshot_date"], ["snapshot_id"]
    )
    timeline = (
        daily_snapshots.withColumnRenamed("snapshot_date", "run_date")
        .unionByName(_get_edits_by_known_date(changes), allowMissingColumns=True)
        .unionByName(_count_sessions_by_known_date(hits), allowMissingColumns=True)
    )
    history_window = Window.partitionBy("campaign").orderBy("run_date")
    month_window = Window.partitionBy("campaign", to_month_key("run_date")).orderBy(
        "run_date"
    )
    rule, custom_target = (
        F.last(F.when(F.col("setting") == name, F.struct("new_value")), True)
        .over(history_window)
        .new_value
        for name in (RULE_SETTING, TARGET_SETTING)
    )
    as_of_state = timeline.withColumns(
        {
            "datediffs": rule,
            "monthly_target": F.coalesce(
                try_parse_long(custom_target), "delivery_target"
            ),
            "monthly_sessions": F.zeroifnull(F.sum("sessions").over(month_window)),
        }
    ).filter(F.col("snapshot_id").isNotNull())
    for name, numerator_col in ("mtd_pct", "monthly_sessions"), (
        "projected_pct",
        "projected_engagements",
    ):
        percent = report_percent(numerator_col, "monthly_target")
        is_valid = (F.col("monthly_target") > 0) & is_finite(percent)
        as_of_state = as_of_state.withColumn(name, F.when(is_valid, percent))
    return with_restricted_proposal(
        with_raw_proposal(with_datediff(as_of_state), policy), policy
    ).select(
        "campaign",
        "run_date",
        "monthly_target",
        "monthly_sessions",
        "mtd_pct",
        "projected_pct",
        "datediff_value",
        "restricted_proposal",
    )


def _get_edits_by_known_date(changes: DataFrame) -> DataFrame:
    """Return each day's latest rule edit and latest valid target edit, known from the next day."""
    setting = F.col("setting")
    is_relevant = (setting == RULE_SETTING) | (
        (setting == TARGET_SETTING) & is_valid_target()
    )
    edits = changes.filter(is_relevant).withColumn(
        "run_date", F.to_date("changed_ts") + 1
    )
    return get_latest_per_key(
        edits, ["campaign", "setting", "run_date"], ["changed_ts", "change_id"]
    )


def _count_sessions_by_known_date(hits: DataFrame) -> DataFrame:
    """Count each month's ``sessions`` by the first run date in that month after they were loaded."""
    month_start = F.to_date((F.col("month_key") * 100 + 1).cast("string"), "yyyyMMdd")
    return (
        filter_dated_hits(filter_countable_hits(hits))
        .groupBy("campaign", "month_key", "session_key")
        .agg(F.min(F.to_date("loaded_ts")).alias("loaded_on"))
        .groupBy("campaign", "month_key", "loaded_on")
        .agg(F.count("*").alias("sessions"))
        .withColumn("run_date", F.greatest(F.col("loaded_on") + 1, month_start))
        .filter(to_month_key("run_date") == F.col("month_key"))
        .select("campaign", "run_date", "sessions")
    )
