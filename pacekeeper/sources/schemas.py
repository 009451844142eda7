"""Schema definitions and validation for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]

TABLES: dict[str, Columns] = {
    "campaign_hits": {
        "campaign": "string",
        "session_key": "bigint",
        "datekey": "int",
        "member_id": "bigint",
        "stream_name": "string",
        "hit_ts": "timestamp_ntz",
        "loaded_ts": "timestamp_ntz",
    },
    "monitor_output": {
        "campaign": "string",
        "monitor_name": "string",
        "rate_classification": "string",
        "delivery_target": "bigint",
        "delivered_engagements": "bigint",
        "projected_engagements": "double",
        "projected_over_under_budget": "double",
        "datediffs": "string",
        "condition_category": "string",
        "total_engagements": "bigint",
        "avg_target_per_month": "double",
        "notes": "string",
        "subscription_program": "string",
        "stream_level_projection": "string",
        "rate_level_projection": "string",
    },
    "monitor_history": {
        "snapshot_id": "bigint",
        "snapshot_date": "date",
        "campaign": "string",
        "monitor_name": "string",
        "rate_classification": "string",
        "delivery_target": "bigint",
        "delivered_engagements": "bigint",
        "projected_engagements": "double",
    },
    "campaign_changes": {
        "change_id": "bigint",
        "campaign": "string",
        "changed_ts": "timestamp_ntz",
        "setting": "string",
        "new_value": "string",
    },
    "campaign_labels": {
        "campaign": "string",
        "label_category": "string",
        "label_name": "string",
    },
    "geo_lists": {"list_id": "bigint", "raw": "string", "campaign": "string"},
    "audience": {
        "member_id": "bigint",
        "city_state_zip": "string",
        "date_of_birth": "date",
    },
    "custom_targets": {"campaign": "string", "custom_target": "bigint"},
    "campaign_notes": {"campaign": "string", "note": "string"},
    "excluded_campaigns": {"campaign": "string"},
    "maxed_out": {"campaign": "string"},
    "category_groups": {"group_code": "string", "category": "string"},
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def to_ddl(columns: Columns) -> str:
    """Format ``columns`` as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def enforce_schema(df: DataFrame, columns: Columns, source: str) -> DataFrame:
    """Select the declared columns from ``df``, or raise if any is missing or has the wrong type.

    NaN is converted to null here, once for all jobs. Spark orders NaN above all numbers, so it
    would otherwise make a campaign appear far over its target.
    """
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')} but should be {dtype}"
        for name, dtype in columns.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatch(f"{source}: {'; '.join(mismatches)}")
    return df.selectExpr(
        *(
            f"nanvl({name}, null) as {name}" if dtype == "double" else name
            for name, dtype in columns.items()
        )
    )
