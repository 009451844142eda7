"""Time series metrics for campaign delivery.

The log is aggregated to one row per campaign and day (or month) before any per-campaign window
function runs. Window partition size therefore depends on the date range, not on campaign volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pacekeeper.functions.dates import Period, datekey_to_date
from pacekeeper.operators.delivery import (
    count_sessions,
    filter_countable_hits,
    count_daily_sessions,
    filter_dated_hits,
    filter_hits_in_period,
    count_new_sessions_by_day,
    collect_session_periods,
)


def _cumulative_window(order_col: str) -> WindowSpec:
    window = Window.partitionBy("campaign").orderBy(order_col)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _clamp_non_negative(value: Column) -> Column:
    return F.greatest(value, F.lit(0))


def compute_pacing_curve(
    hits: DataFrame, targets: DataFrame, month: Period
) -> DataFrame:
    """Compare daily progress with even pacing for each campaign with a positive ``target``.

    ``pace_pct`` is 100 when month-to-date sessions equal the target prorated to that day.
    """
    month_dates = F.explode(F.sequence(F.lit(month.first), F.lit(month.last))).alias(
        "hit_date"
    )
    prorated_target = (
        F.col("target").cast("double") * F.dayofmonth("hit_date") / len(month)
    )
    return (
        targets.filter(F.col("target") > 0)
        .select("campaign", month_dates, "target")
        .join(
            count_new_sessions_by_day(filter_hits_in_period(hits, month)),
            ["campaign", "hit_date"],
            "left",
        )
        .fillna({"new_sessions": 0})
        .withColumn(
            "mtd_sessions", F.sum("new_sessions").over(_cumulative_window("hit_date"))
        )
        .withColumn("pace_pct", F.col("mtd_sessions") / prorated_target * 100)
    )


def compute_contract_completion(hits: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each contract's completion date and its surplus or remaining sessions."""
    progress = count_new_sessions_by_day(hits).withColumn(
        "delivered", F.sum("new_sessions").over(_cumulative_window("hit_date"))
    )
    is_fulfilled = F.col("delivered") >= F.col("contracted_total")
    balance = F.col("sessions") - F.col("contracted_total")
    return (
        contracts.join(progress, "campaign", "left")
        .groupBy("campaign", "contracted_total")
        .agg(
            F.zeroifnull(F.max("delivered")).alias("sessions"),
            F.min(F.when(is_fulfilled, F.col("hit_date"))).alias("completed_on"),
        )
        .withColumn("surplus_sessions", _clamp_non_negative(balance))
        .withColumn("remaining_sessions", _clamp_non_negative(-balance))
    )


def count_rolling_sessions(hits: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Count exact distinct sessions in the ``n`` days ending on each active day, as ``sessions_<n>d``.

    Each active day of a session opens an interval that ends after ``n`` days or on the session's
    next active day, whichever is first. Cumulative sums of the interval entries and exits give the
    distinct counts without duplicating a session into every window that contains it.
    """
    days_until_next = F.datediff(F.get("active", F.col("place") + 1), "hit_date")
    intervals = (
        collect_session_periods(
            filter_countable_hits(hits), datekey_to_date(), "active"
        )
        .select("campaign", "active", F.posexplode("active").alias("place", "hit_date"))
        .groupBy(
            "campaign",
            "hit_date",
            F.least(days_until_next, F.lit(max(spans))).alias("days"),
        )
        .agg(F.count("*").alias("sessions"))
        .repartition("campaign")
    )
    output_cols = {span: f"sessions_{span}d" for span in spans}
    # Span 0 is the entry event shared by all spans; every other value is that span's exit event.
    events = intervals.withColumn("span", F.explode(F.lit([0, *spans]))).withColumn(
        "hit_date", F.date_add("hit_date", F.least("days", "span"))
    )

    def sum_sessions(span: int) -> Column:
        return F.sum(F.when(F.col("span") == span, F.col("sessions")).otherwise(0))

    return (
        events.groupBy("campaign", "hit_date")
        .agg(
            sum_sessions(0).alias("entries"),
            *((sum_sessions(0) - sum_sessions(n)).alias(output_cols[n]) for n in spans),
        )
        .withColumns(
            {
                name: F.sum(name).over(_cumulative_window("hit_date"))
                for name in output_cols.values()
            }
        )
        .filter(F.col("entries") > 0)
        .drop("entries")
    )


def find_delivery_gaps(hits: DataFrame, period: Period, min_days: int) -> DataFrame:
    """Find gaps of at least ``min_days`` days without hits after a campaign's first hit in the period."""
    active_days = (
        filter_hits_in_period(hits, period)
        .select("campaign", "datekey")
        .distinct()
        .select("campaign", datekey_to_date().alias("hit_date"))
        .dropna()
    )
    next_hit_date = F.lead("hit_date").over(
        Window.partitionBy("campaign").orderBy("hit_date")
    )
    gap_end = F.coalesce(F.date_sub(next_hit_date, 1), F.lit(period.last))
    return active_days.select(
        "campaign",
        F.date_add("hit_date", 1).alias("gap_start"),
        gap_end.alias("gap_end"),
        F.datediff(gap_end, "hit_date").alias("gap_days"),
        next_hit_date.isNull().alias("still_open"),
    ).filter(F.col("gap_days") >= min_days)


def detect_delivery_anomalies(
    hits: DataFrame, period: Period, weeks: int, sigmas: int
) -> DataFrame:
    """Find days in the period whose sessions deviate from the same weekday's mean over prior weeks.

    The standard deviation is estimated as the square root of the mean, floored at 1. A day is
    flagged if it is more than ``sigmas`` standard deviations from the mean, even if it has no hits.
    """
    lookback_period = Period(period.first - timedelta(weeks=weeks), period.last)
    week_offset = F.col("weeks_on")
    daily_counts = (
        count_daily_sessions(filter_hits_in_period(hits, lookback_period))
        # Skip campaigns whose daily peak is within the minimum tolerance; they can't be flagged.
        .withColumn("busiest", F.max("sessions").over(Window.partitionBy("campaign")))
        .filter(F.col("busiest") > sigmas)
        .withColumn("weeks_on", F.explode(F.sequence(F.lit(0), F.lit(weeks))))
        .withColumn("hit_date", F.date_add("hit_date", week_offset * 7))
        .filter(F.col("hit_date").between(period.first, period.last))
        .groupBy("campaign", "hit_date")
        .agg(
            F.sum(F.when(week_offset == 0, F.col("sessions"))).alias("sessions"),
            F.sum(F.when(week_offset > 0, F.col("sessions"))).alias("earlier"),
        )
        .fillna(0)
    )
    # Scale both sides of the comparison by weeks squared to keep the arithmetic in integers.
    deviation = (F.col("sessions") * weeks - F.col("earlier")).cast("decimal(18, 0)")
    tolerance = F.greatest("earlier", F.lit(weeks)) * (weeks * sigmas**2)
    return daily_counts.filter(deviation * deviation > tolerance).select(
        "campaign",
        "hit_date",
        "sessions",
        (F.col("earlier") / weeks).alias("baseline"),
        F.when(deviation > 0, "spike").otherwise("drop").alias("direction"),
    )


def monthly_delivery(hits: DataFrame) -> DataFrame:
    """Return ``sessions``, ``new_sessions`` and cumulative new sessions per campaign and month."""
    new_session_key = F.when(F.col("place") == 0, F.col("session_key"))
    return (
        collect_session_periods(hits, F.col("month_key"), "months")
        .select(
            "campaign",
            "session_key",
            F.posexplode("months").alias("place", "month_key"),
        )
        .groupBy("campaign", "month_key")
        .agg(
            F.count("session_key").alias("sessions"),
            F.count(new_session_key).alias("new_sessions"),
        )
        .withColumn(
            "sessions_to_date",
            F.sum("new_sessions").over(_cumulative_window("month_key")),
        )
    )


def compute_shortfall_rollover(targets: DataFrame, hits: DataFrame) -> DataFrame:
    """Return each campaign's session shortfall at the start and end of every month with a target.

    Overdelivery is not carried forward, so the shortfall is never negative. It is computed without
    recursion as the cumulative sum of monthly shortfalls minus that sum's running minimum.
    """
    window = _cumulative_window("month_key")
    running_min = F.least(F.min("balance").over(window), F.lit(0))
    opening_shortfall = F.lag("owed_out", default=0).over(
        Window.partitionBy("campaign").orderBy("month_key")
    )
    delivered = count_sessions(filter_dated_hits(hits), "month_key")
    return (
        targets.join(delivered, ["campaign", "month_key"], "left")
        .fillna({"sessions": 0})
        .withColumn("balance", F.sum(F.col("target") - F.col("sessions")).over(window))
        .withColumn("owed_out", F.col("balance") - running_min)
        .select(
            "campaign",
            "month_key",
            "target",
            "sessions",
            opening_shortfall.alias("owed_in"),
            "owed_out",
        )
    )
