"""Data quality checks for input errors that would silently distort a report."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.functions.campaigns import TEN_HOUR_MONITOR, is_campaign_level
from pacekeeper.functions.dates import (
    Period,
    is_valid_datekey,
    to_month_key,
    timestamp_ntz_literal,
)
from pacekeeper.operators.campaigns import get_campaign_names
from pacekeeper.operators.delivery import (
    count_sessions,
    filter_countable_hits,
    filter_dated_hits,
    filter_hits_in_period,
)
from pacekeeper.operators.monitoring import filter_campaign_level, filter_by_monitor


def check_input_quality(
    hits: DataFrame, monitor_output: DataFrame, audience: DataFrame
) -> DataFrame:
    """Return ``rows_checked`` and ``rows_failed`` for all eleven checks, even on empty tables."""
    projection = F.col("projected_over_under_budget")
    hit_constraints = {
        "hit_no_campaign": F.col("campaign").isNotNull(),
        "hit_no_session": F.col("session_key").isNotNull(),
        "hit_bad_date": is_valid_datekey(),
    }
    monitor_constraints = {
        "monitor_bad_target": F.col("delivery_target") > 0,
        "monitor_bad_contract": F.col("total_engagements") > 0,
        "monitor_no_projection": projection.isNotNull() & ~F.isnan(projection),
        "monitor_no_rule": F.col("datediffs").isNotNull(),
    }
    results = [
        _check_values(hits, hit_constraints),
        _check_foreign_key("hit_unmonitored", hits, "campaign", monitor_output),
        _check_foreign_key("hit_unknown_member", hits, "member_id", audience),
        _check_unique("hit_repeat", hits, hits.columns),
        _check_values(monitor_output, monitor_constraints),
        _check_unique(
            "monitor_repeated_key", monitor_output, ["campaign", "monitor_name"]
        ),
    ]
    return reduce(DataFrame.unionByName, results)


def _check_values(df: DataFrame, constraints: Mapping[str, Column]) -> DataFrame:
    failure_counts = {
        name: F.count("*") - F.count_if(condition)
        for name, condition in constraints.items()
    }
    return _summarize_checks(df, F.count("*"), failure_counts)


def _check_foreign_key(
    check_name: str, df: DataFrame, key: str, reference_df: DataFrame
) -> DataFrame:
    reference_keys = reference_df.select(key, F.lit(True).alias("found")).distinct()
    joined = df.groupBy(key).count().join(reference_keys, key, "left")
    is_orphan = F.col(key).isNotNull() & F.col("found").isNull()
    return _summarize_checks(
        joined, F.sum("count"), {check_name: F.sum(F.when(is_orphan, F.col("count")))}
    )


def _check_unique(check_name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _summarize_checks(
        df.groupBy(*keys).count(),
        F.sum("count"),
        {check_name: F.sum(F.col("count") - 1)},
    )


def _summarize_checks(
    df: DataFrame, row_count: Column, failure_counts: Mapping[str, Column]
) -> DataFrame:
    totals = df.agg(
        row_count.alias("rows_checked"),
        *(count.alias(name) for name, count in failure_counts.items())
    )
    return (
        totals.fillna(0)
        .unpivot("rows_checked", list(failure_counts), "check_name", "rows_failed")
        .select("check_name", "rows_checked", "rows_failed")
    )


def find_monitor_conflicts(monitor_output: DataFrame) -> DataFrame:
    """Return campaigns whose forecasts disagree on target, contract, category or rule.

    Null counts as a distinct value.
    """
    compared_columns = {
        "targets": "delivery_target",
        "contracts": "total_engagements",
        "categories": "condition_category",
        "rule_texts": "datediffs",
    }
    distinct_counts = (
        F.count_distinct(F.struct(column)).alias(name)
        for name, column in compared_columns.items()
    )
    return (
        filter_campaign_level(monitor_output.dropna(subset="campaign"))
        .groupBy("campaign")
        .agg(F.count("*").alias("monitor_rows"), *distinct_counts)
        .filter(F.greatest(*compared_columns) > 1)
    )


def find_coverage_gaps(
    hits: DataFrame, monitor_output: DataFrame, config_tables: Sequence[DataFrame]
) -> DataFrame:
    """Return campaigns that never appear in a report because they lack hits, a forecast or both."""
    sources = [
        count_sessions(hits),
        get_campaign_names(monitor_output).withColumn("monitored", F.lit(True)),
        *(
            get_campaign_names(table).withColumn("configured", F.lit(True))
            for table in config_tables
        ),
    ]
    coverage = (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources)
        .groupBy("campaign")
        .agg(
            F.max("sessions").alias("sessions"),
            (F.count("monitored") > 0).alias("monitored"),
            F.count("configured").cast("int").alias("config_tables"),
        )
    )
    has_hits = F.col("sessions").isNotNull()
    is_monitored = F.col("monitored")
    problem = (
        F.when(has_hits, "unmonitored")
        .when(is_monitored, "never_delivered")
        .otherwise("stale_entry")
    )
    return coverage.filter(~(has_hits & is_monitored)).select(
        "campaign",
        problem.alias("problem"),
        F.zeroifnull("sessions").alias("sessions"),
        "config_tables",
    )


def find_guide_omissions(
    monitor_output: DataFrame, counts: DataFrame, excluded_campaigns: DataFrame
) -> DataFrame:
    """Return monitored campaigns missing from the quick guide, with the first matching ``reason``.

    ``monthly_sessions`` comes from ``session_counts`` and measures delivery that is not paced.
    """
    in_guide = is_campaign_level() & (F.col("monitor_name") == TEN_HOUR_MONITOR)
    excluded = get_campaign_names(excluded_campaigns).withColumn(
        "is_excluded", F.lit(True)
    )
    reason = (
        F.when(F.col("is_excluded"), "excluded")
        .when(F.col("campaign_level_rows") == 0, "stream_level_only")
        .when(F.col("guide_rows") == 0, "no_ten_hour_forecast")
        .when(F.col("lifetime_sessions").isNull(), "never_delivered")
    )
    return (
        monitor_output.groupBy("campaign")
        .agg(
            F.count_if(is_campaign_level()).alias("campaign_level_rows"),
            F.count_if(in_guide).alias("guide_rows"),
        )
        .join(excluded, "campaign", "left")
        .join(counts, "campaign", "left")
        .select("campaign", reason.alias("reason"), "monthly_sessions")
        .fillna(0)
        .dropna()
    )


def reconcile_delivered_counts(
    monitor_output: DataFrame, hits: DataFrame, report_date: date
) -> DataFrame:
    """Compare the ten-hour monitor's month-to-date count with the engagement log's.

    The log's count is reported both with and without late-arriving hits.
    """
    reported_counts = (
        filter_by_monitor(
            filter_campaign_level(monitor_output.dropna(subset="campaign")),
            TEN_HOUR_MONITOR,
        )
        .groupBy("campaign")
        .agg(F.max("delivered_engagements").alias("reported"))
    )
    logged_counts = _count_on_time_sessions(
        filter_hits_in_period(hits, Period.month_to_date(report_date)),
        F.col("loaded_ts") < timestamp_ntz_literal(report_date),
    ).toDF("campaign", "logged", "logged_in_time")
    return (
        reported_counts.join(logged_counts, "campaign", "left")
        .fillna(0, ["logged", "logged_in_time"])
        .withColumn("difference", F.col("reported") - F.col("logged"))
    )


def find_restated_months(hits: DataFrame) -> DataFrame:
    """Return the campaign months that gained sessions from hits loaded after month end."""
    loaded_before_close = to_month_key("loaded_ts") <= F.col("month_key")
    return (
        _count_on_time_sessions(
            filter_dated_hits(hits), loaded_before_close, "month_key"
        )
        .filter(F.col("sessions") > F.col("in_time"))
        .select(
            "campaign",
            "month_key",
            F.col("in_time").alias("sessions_at_close"),
            F.col("sessions").alias("final_sessions"),
            (F.col("sessions") - F.col("in_time")).alias("added_sessions"),
        )
    )


def _count_on_time_sessions(
    hits: DataFrame, is_on_time: Column, *group_cols: str
) -> DataFrame:
    return (
        filter_countable_hits(hits)
        .groupBy("campaign", *group_cols, "session_key")
        .agg(F.bool_or(is_on_time).alias("in_time"))
        .groupBy("campaign", *group_cols)
        .agg(F.count("*").alias("sessions"), F.count_if("in_time").alias("in_time"))
    )


def find_suspect_sessions(
    hits: DataFrame, min_campaigns: int, max_duration: timedelta
) -> DataFrame:
    """Return sessions that span too many campaigns, or last too long, to be one person's visit."""
    return (
        hits.filter(F.col("session_key").isNotNull())
        .groupBy("session_key")
        .agg(
            F.count_distinct("campaign").alias("campaigns"),
            F.count("*").alias("hit_rows"),
            F.min("hit_ts").alias("first_ts"),
            F.max("hit_ts").alias("last_ts"),
        )
        .filter(
            (F.col("campaigns") >= min_campaigns)
            | (F.col("last_ts") - F.col("first_ts") > F.lit(max_duration))
        )
    )
