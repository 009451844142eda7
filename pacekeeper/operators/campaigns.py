"""Campaign lookups shared across jobs: names, targets, categories and manufacturers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_dimension
from pacekeeper.functions.campaigns import MANUFACTURER_LABEL
from pacekeeper.functions.dates import to_month_key


def get_campaign_names(df: DataFrame) -> DataFrame:
    """Return the distinct non-null campaign names."""
    return df.select("campaign").dropna().distinct()


def count_rows_per_campaign(df: DataFrame) -> DataFrame:
    """Return the row ``count`` per campaign, which joins use to detect skewed keys."""
    return df.groupBy("campaign").count()


def semi_join_campaigns(
    df: DataFrame, lookup_df: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose campaign appears in ``lookup_df``.

    Unless every campaign has few rows, pass approximate ``key_counts`` so that skewed keys are
    spread across partitions.
    """
    # Spark would push a semi-join below any aggregation and shuffle its input by campaign alone.
    how = "inner" if key_counts is None else "left_semi"
    return _join_on_campaign(df, get_campaign_names(lookup_df), how, key_counts)


def anti_join_campaigns(
    df: DataFrame, lookup_df: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Return the rows that ``semi_join_campaigns`` filters out."""
    return _join_on_campaign(df, get_campaign_names(lookup_df), "left_anti", key_counts)


def _join_on_campaign(
    df: DataFrame, campaigns: DataFrame, how: str, key_counts: DataFrame | None
) -> DataFrame:
    if key_counts is None:
        return df.join(campaigns, "campaign", how)
    return join_dimension(df, campaigns, "campaign", how, key_counts=key_counts)


def require_unique_campaigns(df: DataFrame, table_name: str) -> DataFrame:
    """Return an analyst-maintained table, failing the job if a campaign has duplicate rows.

    Deduplicating silently would hide the mistake, and keeping both would duplicate report rows.
    """
    first_values = (F.first(name).alias(name) for name in df.drop("campaign").columns)
    grouped = df.groupBy("campaign").agg(F.count("*").alias("entries"), *first_values)
    error_message = F.format_string(
        f"{table_name} lists the campaign '%s' more than once", "campaign"
    )
    return grouped.filter(
        F.assert_true(F.col("entries") == 1, error_message).isNull()
    ).drop("entries")


def get_campaign_contracts(monitor_output: DataFrame) -> DataFrame:
    """Return the maximum ``contracted_total`` for each campaign that has a positive one."""
    return (
        monitor_output.filter(
            F.col("campaign").isNotNull() & (F.col("total_engagements") > 0)
        )
        .groupBy("campaign")
        .agg(F.max("total_engagements").alias("contracted_total"))
    )


def get_monthly_targets(
    monitor_output: DataFrame, custom_targets: DataFrame
) -> DataFrame:
    """Return each monitored campaign's ``target``: the analyst override, else the monitors' max."""
    overrides = require_unique_campaigns(custom_targets, "custom_targets")
    return (
        monitor_output.dropna(subset="campaign")
        .groupBy("campaign")
        .agg(F.max("delivery_target").alias("standard_target"))
        .join(overrides, "campaign", "left")
        .select(
            "campaign", F.coalesce("custom_target", "standard_target").alias("target")
        )
    )


def get_recorded_targets(monitor_history: DataFrame) -> DataFrame:
    """Return the latest positive ``target`` recorded for each campaign and ``month_key``."""
    snapshot_order = F.struct("snapshot_date", "snapshot_id")
    return (
        monitor_history.filter(
            F.col("campaign").isNotNull() & (F.col("delivery_target") > 0)
        )
        .groupBy("campaign", to_month_key("snapshot_date").alias("month_key"))
        .agg(F.max_by("delivery_target", snapshot_order).alias("target"))
    )


def get_campaign_categories(monitor_output: DataFrame) -> DataFrame:
    """Return the distinct pairs of campaign and therapeutic ``category``."""
    pairs = monitor_output.select(
        "campaign", F.col("condition_category").alias("category")
    )
    return pairs.dropna().distinct()


def get_campaign_manufacturers(campaign_labels: DataFrame) -> DataFrame:
    """Return the distinct pairs of campaign and ``manufacturer``, including nulls."""
    return (
        campaign_labels.filter(F.col("label_category") == MANUFACTURER_LABEL)
        .select("campaign", F.col("label_name").alias("manufacturer"))
        .distinct()
    )


def get_analyst_groups(category_groups: DataFrame) -> DataFrame:
    """Return the distinct pairs of lowercased ``group_code`` and ``category``."""
    pairs = category_groups.select(
        F.lower("group_code").alias("group_code"), "category"
    )
    return pairs.dropna().distinct()
