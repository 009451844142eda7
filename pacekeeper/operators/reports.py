"""Layouts for the four pacing reports, and the final enrichment steps for the quick guide."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_many_to_many, join_dimension
from pacekeeper.operators.campaigns import (
    get_campaign_manufacturers,
    require_unique_campaigns,
)


def with_manufacturer(
    df: DataFrame, campaign_labels: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Add ``manufacturer``, with one row per manufacturer, or null if the campaign has none."""
    return join_many_to_many(
        df, get_campaign_manufacturers(campaign_labels), "campaign", "left", key_counts
    )


def with_note(
    df: DataFrame, campaign_notes: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Add the analyst's ``note`` for the campaign, or null if there is none."""
    notes = require_unique_campaigns(campaign_notes, "campaign_notes")
    return join_dimension(df, notes, "campaign", "left", key_counts=key_counts)


def by_campaign(forecasts: DataFrame) -> DataFrame:
    """Sort forecasts by campaign, then monitor."""
    return _sort_with_salt(forecasts, "campaign", "monitor_name")


def by_completion(totals: DataFrame) -> DataFrame:
    """Sort totals by contract completion (descending, nulls last), then campaign."""
    return _sort_with_salt(totals, F.desc_nulls_last("contract_pct"), "campaign")


def by_category(guide: DataFrame) -> DataFrame:
    """Sort the guide by category (nulls last), then campaign and manufacturer."""
    return _sort_with_salt(
        guide, F.asc_nulls_last("category"), "campaign", "manufacturer"
    )


def _sort_with_salt(df: DataFrame, *sort_columns: Column | str) -> DataFrame:
    """Sort with salt columns so that a skewed campaign's tied rows don't all go to one task.

    A row hash breaks ties deterministically, and the source partition ID spreads out identical rows.
    """
    salt_columns = {"_lot": F.xxhash64(*df.columns), "_origin": F.spark_partition_id()}
    return (
        df.withColumns(salt_columns)
        .orderBy(*sort_columns, *salt_columns)
        .drop(*salt_columns)
    )


@dataclass(frozen=True)
class ReportLayout:
    """A report's published format: title, ordered column-to-header mapping and sort order."""

    title: str
    headers: Mapping[str, str]
    order: Callable[[DataFrame], DataFrame]

    def select(self, df: DataFrame) -> DataFrame:
        """Select the report's columns, keeping their internal names."""
        return df.select(*self.headers)

    def present(self, df: DataFrame) -> DataFrame:
        """Sort the report and rename its columns to their display headers for publishing."""
        return self.order(self.select(df)).toDF(*self.headers.values())

    def restore(self, published_df: DataFrame) -> DataFrame:
        """Rename a published report's columns back to their internal names."""
        return published_df.select(*self.headers.values()).toDF(*self.headers)


# Titles and headers that report consumers expect, in display order.
_PROJECTION_HEADERS = {
    "campaign": "campaign",
    "monitor_name": "monitor_name",
    "status": "Status",
    "monthly_target": "MonthlyTarget",
    "mtd_engagements": "MTDEons",
    "month_projection": "TotalMonthProjection",
    "projected_pct": "ProjectedTotal",
    "datediffs": "datediffs",
    "category": "TherapeuticCategory",
    "contracted_total": "ContractedTotal",
    "avg_target_per_month": "avg_target_per_month",
    "notes": "notes",
    "subscription_program": "SubscriptionProgram",
}
_GUIDE_HEADERS = {
    "campaign": "campaign",
    "manufacturer": "Manufacturer",
    "category": "Therapeutic Category",
    "subscription_program": "Subscription",
    "contract_pct": "% Contract Complete",
    "datediff": "datediff",
    "status": "Status",
    "mtd_pct": "Current %",
    "projected_pct": "10 hr Projected %",
    "proposed_datediff": "Proposed Datediff",
    "note": "My Notes",
    "notes": "AI Notes",
}
_TOTALS_HEADERS = {
    "campaign": "campaign",
    "contracted_total": "ContractedTotal",
    "contract_pct": "% Contract Complete",
    "monthly_sessions": "CurrentMonthlyTotal",
    "monthly_target": "MonthlyTarget",
    "mtd_pct": "MTD % Complete",
}
QUICK_GUIDE = ReportLayout("Quick Guide", _GUIDE_HEADERS, by_category)
TEN_HOUR_PROJECTION = ReportLayout(
    "10 Hour Projection", _PROJECTION_HEADERS, by_campaign
)
SEVEN_DAY_PROJECTION = ReportLayout(
    "7 Day Projection", _PROJECTION_HEADERS, by_campaign
)
CAMPAIGN_TOTALS = ReportLayout("Campaign Totals", _TOTALS_HEADERS, by_completion)
LAYOUTS = (QUICK_GUIDE, TEN_HOUR_PROJECTION, SEVEN_DAY_PROJECTION, CAMPAIGN_TOTALS)
