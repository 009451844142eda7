"""Project month-end delivery directly from the engagement log."""

from collections import Counter
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.timeline import get_latest_per_key
from pacekeeper.functions.campaigns import SEVEN_DAY_MONITOR, TEN_HOUR_MONITOR
from pacekeeper.functions.dates import (
    HOUR,
    Period,
    datekey_to_date,
    floor_div,
    datetime_to_hour_slot,
    last_business_hours,
    time_slot,
    timestamp_ntz_literal,
)
from pacekeeper.functions.numbers import percent_of_goal
from pacekeeper.operators.campaigns import get_recorded_targets
from pacekeeper.operators.changes import RULE_SETTING, get_latest_changes
from pacekeeper.operators.delivery import (
    get_campaign_sessions,
    count_sessions,
    filter_hits_in_period,
)
from pacekeeper.operators.monitoring import filter_campaign_level

BASELINE_WEEKS = 5
RECENT_BUSINESS_HOURS = 10

# A projection-to-target ratio in this half-open range [low, high) is classified as 'On pace'.
ON_PACE_RANGE = (0.95, 1.10)

# Additive smoothing: sessions added to the numerator and denominator of the pace ratio, so that a
# few quiet or busy hours don't dominate a small campaign's monthly projection.
PACE_DAMPING = 10

_HOURS_PER_WEEK = 7 * 24


def compute_weekday_outlook(hits: DataFrame, report_date: date) -> DataFrame:
    """Compute each campaign's month-to-date and expected remaining sessions.

    ``mtd_sessions`` counts sessions delivered before the report date. ``sessions_to_come`` sums the
    five-week weekday average for each remaining day of the month.
    """
    weekday_counts = Counter(
        day.weekday() for day in Period.rest_of_month(report_date).days()
    )
    weekday_weight = F.get(
        F.lit([weekday_counts[weekday] for weekday in range(7)]), "weekday"
    )
    is_month_to_date = Period.month_to_date(report_date).holds()
    baseline_hits = filter_hits_in_period(
        hits, Period.weeks_before(report_date, BASELINE_WEEKS)
    )
    return (
        get_campaign_sessions(baseline_hits, "datekey")
        .withColumn("weekday", F.weekday(datekey_to_date()))
        .groupBy("campaign")
        .agg(
            F.count_distinct(F.when(is_month_to_date, F.col("session_key"))).alias(
                "mtd_sessions"
            ),
            (F.zeroifnull(F.sum(weekday_weight)) / BASELINE_WEEKS).alias(
                "sessions_to_come"
            ),
        )
    )


def compute_five_week_projection(
    hits: DataFrame, targets: DataFrame, report_date: date
) -> DataFrame:
    """Project each campaign's month-end sessions using weekday averages for the remaining days."""
    return (
        targets.join(compute_weekday_outlook(hits, report_date), "campaign", "left")
        .fillna(0, ["mtd_sessions", "sessions_to_come"])
        .withColumn(
            "projected_sessions", F.col("mtd_sessions") + F.col("sessions_to_come")
        )
        .withColumn("projected_pct", percent_of_goal("projected_sessions", "target"))
        .select(
            "campaign", "target", "mtd_sessions", "projected_sessions", "projected_pct"
        )
    )


def count_recent_and_baseline_sessions(
    hits: DataFrame, hours: Sequence[datetime]
) -> DataFrame:
    """Count each campaign's ``recent_sessions`` in ``hours`` and its ``usual_sessions``, the mean for
    the same hours over the previous five weeks. ``hours`` must be ascending and span at most a week.
    """
    latest_slot = datetime_to_hour_slot(hours[-1])
    hours_back = latest_slot - time_slot("hit_ts", HOUR)
    in_range = (
        F.col("hit_ts")
        >= timestamp_ntz_literal(hours[0] - timedelta(weeks=BASELINE_WEEKS))
    ) & (F.col("hit_ts") < timestamp_ntz_literal(hours[-1] + timedelta(hours=1)))
    is_matching_hour = (hours_back % _HOURS_PER_WEEK).isin(
        [latest_slot - datetime_to_hour_slot(h) for h in hours]
    )
    matching_hits = hits.filter(in_range & is_matching_hour).withColumn(
        "weeks_back", floor_div(hours_back, _HOURS_PER_WEEK)
    )

    def sum_sessions_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("sessions")).otherwise(0))

    return (
        count_sessions(matching_hits, "weeks_back")
        .groupBy("campaign")
        .agg(
            sum_sessions_if(F.col("weeks_back") == 0).alias("recent_sessions"),
            (sum_sessions_if(F.col("weeks_back") > 0) / BASELINE_WEEKS).alias(
                "usual_sessions"
            ),
        )
    )


def compute_business_hour_pace(
    hits: DataFrame, campaigns: DataFrame, run_time: datetime
) -> DataFrame:
    """Compare each campaign's last ten business hours with its baseline; a ``pace`` of 1 is normal."""
    counts = count_recent_and_baseline_sessions(
        hits, last_business_hours(run_time, RECENT_BUSINESS_HOURS)
    )
    return (
        campaigns.join(counts, "campaign", "left")
        .fillna(0)
        .withColumn("pace", F.try_divide("recent_sessions", "usual_sessions"))
    )


def get_campaign_settings(
    monitor_output: DataFrame,
    monitor_history: DataFrame,
    changes: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Return one row per campaign with its forecast settings as of ``run_time``.

    The rule text is the latest in the audit log, and the target is the latest recorded this month.
    Both fall back to the campaign-level monitor row with the largest target, which also supplies
    the descriptive columns.
    """
    setting_columns = [
        "delivery_target",
        "total_engagements",
        "condition_category",
        "datediffs",
    ]
    setting_columns += ["avg_target_per_month", "subscription_program", "notes"]
    monitor_settings = (
        filter_campaign_level(monitor_output)
        .dropna(subset="campaign")
        .select("campaign", *setting_columns)
    )
    is_month_to_date = F.col("snapshot_date").between(
        run_time.date().replace(day=1), run_time.date()
    )
    targets = get_recorded_targets(monitor_history.filter(is_month_to_date))
    rules = get_latest_changes(
        changes.filter(
            (F.col("setting") == RULE_SETTING)
            & (F.col("changed_ts") <= timestamp_ntz_literal(run_time))
        )
    )
    rule = F.when(F.col("change_id").isNull(), F.col("datediffs")).otherwise(
        F.col("new_value")
    )
    return (
        get_latest_per_key(monitor_settings, ["campaign"], setting_columns)
        .join(targets, "campaign", "left")
        .join(rules, "campaign", "left")
        .withColumn("delivery_target", F.coalesce("target", "delivery_target"))
        .withColumn("datediffs", rule)
        .select("campaign", *setting_columns)
    )


def rebuild_monitors(
    hits: DataFrame, settings: DataFrame, run_time: datetime
) -> DataFrame:
    """Recompute the 10-hour and 7-day monitor forecasts from the hits loaded by ``run_time``.

    Both project the remaining days at their five-week weekday averages, scaled by the pace over
    the last ten business hours or the last seven days, respectively.
    """
    loaded_hits = hits.filter(F.col("loaded_ts") <= timestamp_ntz_literal(run_time))
    midnight = datetime.combine(run_time.date(), time.min)
    ten_hour_counts = count_recent_and_baseline_sessions(
        loaded_hits, last_business_hours(run_time, RECENT_BUSINESS_HOURS)
    )
    seven_day_counts = count_recent_and_baseline_sessions(
        loaded_hits,
        [
            midnight - timedelta(hours=offset)
            for offset in range(_HOURS_PER_WEEK, 0, -1)
        ],
    )
    pace_counts = ten_hour_counts.withColumn(
        "monitor_name", F.lit(TEN_HOUR_MONITOR)
    ).unionByName(seven_day_counts.withColumn("monitor_name", F.lit(SEVEN_DAY_MONITOR)))
    pace = (F.col("recent_sessions") + PACE_DAMPING) / (
        F.col("usual_sessions") + PACE_DAMPING
    )
    projected = F.col("mtd_sessions") + F.col("sessions_to_come") * pace
    ratio = F.when(F.col("delivery_target") > 0, projected / F.col("delivery_target"))
    forecast_columns = {
        "rate_classification": _pacing_status(projected, ratio),
        "delivered_engagements": F.col("mtd_sessions"),
        "projected_engagements": projected,
        "projected_over_under_budget": ratio,
        "stream_level_projection": F.lit("false"),
        "rate_level_projection": F.lit("false"),
    }
    return (
        settings.join(
            compute_weekday_outlook(loaded_hits, run_time.date()), "campaign", "left"
        )
        .withColumn(
            "monitor_name", F.explode(F.lit([TEN_HOUR_MONITOR, SEVEN_DAY_MONITOR]))
        )
        .join(pace_counts, ["campaign", "monitor_name"], "left")
        .fillna(
            0, ["mtd_sessions", "sessions_to_come", "recent_sessions", "usual_sessions"]
        )
        .withColumns(forecast_columns)
        .select(*settings.columns, "monitor_name", *forecast_columns)
    )


def _pacing_status(projected: Column, ratio: Column) -> Column:
    low, high = ON_PACE_RANGE
    return (
        F.when(projected == 0, "No delivery")
        .when(ratio < low, "Under")
        .when(ratio < high, "On pace")
        .when(ratio >= high, "Over")
    )
