"""Accuracy and consistency metrics for the upstream monitors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekeeper.cluster.timeline import get_latest_per_key
from pacekeeper.functions.campaigns import SEVEN_DAY_MONITOR, TEN_HOUR_MONITOR
from pacekeeper.functions.dates import to_month_key
from pacekeeper.functions.numbers import is_finite
from pacekeeper.operators.delivery import count_sessions, filter_dated_hits
from pacekeeper.operators.monitoring import filter_campaign_level


def get_corrected_snapshots(monitor_history: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the latest snapshot for each campaign, monitor and date."""
    key_columns = ["campaign", "monitor_name", "snapshot_date"]
    snapshots = monitor_history.dropna(subset=key_columns).select(
        *key_columns, "snapshot_id", *columns
    )
    return get_latest_per_key(snapshots, key_columns, ["snapshot_id"])


def compute_accuracy_by_week(monitor_history: DataFrame, hits: DataFrame) -> DataFrame:
    """Compute each monitor's forecast error against month-end actuals, by week of the month."""
    snapshots = (
        get_corrected_snapshots(monitor_history, "projected_engagements")
        .filter(is_finite("projected_engagements"))
        .withColumn("month_key", to_month_key("snapshot_date"))
    )
    actuals = count_sessions(filter_dated_hits(hits), "month_key")
    actual = F.zeroifnull("sessions")
    error = F.col("projected_engagements") - actual
    week = F.ceil(F.dayofmonth("snapshot_date") / 7).cast("int")
    return (
        snapshots.join(actuals, ["campaign", "month_key"], "left")
        .groupBy("monitor_name", week.alias("week_of_month"))
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
            F.try_divide(F.sum(F.abs(error)), F.sum(actual)).alias("relative_error"),
        )
    )


def find_monitor_disagreements(monitor_output: DataFrame) -> DataFrame:
    """Find campaigns where the 10-hour and 7-day monitors disagree on whether the target will be met."""
    ratio = F.col("projected_over_under_budget")

    def max_ratio(monitor_name: str) -> Column:
        return F.max(F.when(F.col("monitor_name") == monitor_name, ratio))

    hour_ratio = F.col("hour_ratio")
    week_ratio = F.col("week_ratio")
    return (
        filter_campaign_level(monitor_output)
        .filter(F.col("campaign").isNotNull() & ~F.isnan(ratio))
        .groupBy("campaign")
        .agg(
            max_ratio(TEN_HOUR_MONITOR).alias("hour_ratio"),
            max_ratio(SEVEN_DAY_MONITOR).alias("week_ratio"),
        )
        .filter((hour_ratio < 1) != (week_ratio < 1))
        .withColumn(
            "trend",
            F.when(hour_ratio > week_ratio, "speeding up").otherwise("slowing down"),
        )
    )


def count_status_transitions(monitor_history: DataFrame) -> DataFrame:
    """Count the status transitions between consecutive snapshots for each monitor.

    Snapshots are deduplicated to their latest correction first, so each campaign's window
    partition has at most one row per day.
    """
    history_window = Window.partitionBy("campaign", "monitor_name").orderBy(
        "snapshot_date"
    )
    from_status_window = Window.partitionBy("monitor_name", "from_status")
    return (
        get_corrected_snapshots(monitor_history, "rate_classification")
        .withColumn("to_status", F.coalesce("rate_classification", F.lit("unknown")))
        .withColumn("from_status", F.lag("to_status").over(history_window))
        .dropna(subset="from_status")
        .groupBy("monitor_name", "from_status", "to_status")
        .agg(F.count("*").alias("transitions"))
        .withColumn(
            "share",
            F.col("transitions") / F.sum("transitions").over(from_status_window),
        )
    )
