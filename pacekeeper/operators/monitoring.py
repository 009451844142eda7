"""Transform upstream monitor output into the forecasts used by the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_dimension
from pacekeeper.functions.campaigns import is_campaign_level, subscription_flag
from pacekeeper.functions.numbers import report_percent, round_half_away
from pacekeeper.operators.campaigns import (
    get_analyst_groups,
    anti_join_campaigns,
    require_unique_campaigns,
    count_rows_per_campaign,
)

# Passing this value as a category (case-insensitive) selects the analyst group with this code.
REPORT_GROUP = "cm"


def filter_campaign_level(monitor_output: DataFrame) -> DataFrame:
    """Keep campaign-level forecasts, dropping those for individual message streams."""
    return monitor_output.filter(is_campaign_level())


def select_forecasts(monitor_output: DataFrame) -> DataFrame:
    """Select the thirteen report columns, converting the projected ratio to a percentage."""
    return monitor_output.select(
        "campaign",
        "monitor_name",
        F.col("rate_classification").alias("status"),
        F.col("delivery_target").alias("monthly_target"),
        F.col("delivered_engagements").alias("mtd_engagements"),
        F.col("projected_engagements").alias("month_projection"),
        round_half_away(F.col("projected_over_under_budget") * 100, 2).alias(
            "projected_pct"
        ),
        "datediffs",
        F.col("condition_category").alias("category"),
        F.col("total_engagements").alias("contracted_total"),
        "avg_target_per_month",
        "notes",
        subscription_flag().alias("subscription_program"),
    )


def apply_custom_targets(
    forecasts: DataFrame, custom_targets: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Override the monthly target and recompute ``projected_pct`` where an analyst set a target."""
    overrides = require_unique_campaigns(custom_targets, "custom_targets")
    projected_pct = F.when(
        F.col("custom_target").isNull(), F.col("projected_pct")
    ).otherwise(report_percent("month_projection", "custom_target"))
    target = F.coalesce("custom_target", "monthly_target")
    return (
        join_dimension(forecasts, overrides, "campaign", "left", key_counts=key_counts)
        .withColumns({"monthly_target": target, "projected_pct": projected_pct})
        .select(*forecasts.columns)
    )


def get_reportable_forecasts(
    forecasts: DataFrame, custom_targets: DataFrame, excluded_campaigns: DataFrame
) -> DataFrame:
    """Deduplicate forecasts, then apply the analysts' exclusions and custom targets.

    Deduplication runs before targets are overridden, so rows that differ only in their standard
    target are all retained.
    """
    key_counts = count_rows_per_campaign(forecasts)
    included = anti_join_campaigns(forecasts.distinct(), excluded_campaigns, key_counts)
    return apply_custom_targets(included, custom_targets, key_counts)


def filter_by_monitor(forecasts: DataFrame, monitor_name: str) -> DataFrame:
    """Filter forecasts by exact monitor name."""
    return forecasts.filter(F.col("monitor_name") == monitor_name)


def filter_by_category(forecasts: DataFrame, category: str | None) -> DataFrame:
    """Filter forecasts by exact therapeutic category, or return all rows if none is given."""
    return forecasts.filter(F.col("category") == category) if category else forecasts


def filter_by_group(
    forecasts: DataFrame, category_groups: DataFrame, group_code: str
) -> DataFrame:
    """Filter forecasts to an analyst group's categories. ``group_code`` is case-insensitive."""
    group_categories = get_analyst_groups(category_groups).filter(
        F.col("group_code") == group_code.lower()
    )
    return join_dimension(forecasts, group_categories, "category", "left_semi").select(
        *forecasts.columns
    )


def is_report_group(category: str | None) -> bool:
    """Return True if ``category`` refers to the analyst group rather than a single category."""
    return bool(category) and category.lower() == REPORT_GROUP
