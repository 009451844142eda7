"""Process the audit log of campaign edits and relate the edits to delivery.

Most campaigns have only a few edits, so their hits are joined directly to the edits. For campaigns
with many edits as well as many hits, both are unioned into one timeline and processed in a single
sweep-line pass.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_dimension, split_by_key_frequency
from pacekeeper.cluster.scratch import materialized
from pacekeeper.cluster.timeline import (
    as_of_join,
    get_latest_per_key,
    with_previous_value,
    with_running_aggregate,
)
from pacekeeper.functions import clauses
from pacekeeper.functions.dates import (
    WEEK,
    epoch_micros,
    floor_div,
    timestamp_ntz_literal,
)
from pacekeeper.functions.numbers import try_parse_long
from pacekeeper.operators.campaigns import get_campaign_names, require_unique_campaigns
from pacekeeper.operators.delivery import filter_countable_hits
from pacekeeper.operators.members import get_birth_dates
from pacekeeper.operators.proposals import with_datediff

# Settings tracked in the audit log.
RULE_SETTING = "datediffs"
TARGET_SETTING = "custom_target"
ASSIGNMENT_SETTING = "assignment"

# The only assignment value that deactivates a campaign.
UNASSIGNED = "unassigned"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each campaign's latest change, breaking timestamp ties by highest ``change_id``."""
    return get_latest_per_key(changes, ["campaign"], ["changed_ts", "change_id"])


def get_rule_changes(changes: DataFrame) -> DataFrame:
    """Return the rule edits that took effect, deduplicated by campaign and timestamp."""
    edits = changes.filter(F.col("setting") == RULE_SETTING).drop("setting")
    return get_latest_per_key(edits, ["campaign", "changed_ts"], ["change_id"])


def build_rule_versions(changes: DataFrame) -> DataFrame:
    """Build each campaign's rule history (SCD Type 2) as ``[valid_from, valid_to)`` intervals.

    An edit that leaves the rule text unchanged does not create a new version.
    """
    edits = with_previous_value(
        get_rule_changes(changes), "new_value", keys=["campaign"], time="changed_ts"
    )
    previous = F.col("previous")
    is_new_version = previous.isNull() | ~F.col("new_value").eqNullSafe(
        previous["new_value"]
    )
    version_starts = with_datediff(edits.filter(is_new_version), "new_value").select(
        "campaign",
        "change_id",
        F.col("changed_ts").alias("valid_from"),
        "datediff_value",
    )
    versions = with_running_aggregate(
        materialized(version_starts),
        "version_no",
        F.sum,
        F.lit(1),
        keys=["campaign"],
        position=epoch_micros("valid_from"),
    )
    versions = materialized(
        versions.withColumn("version_no", F.col("version_no").cast("int"))
    )
    version_ends = versions.selectExpr(
        "campaign", "version_no - 1 as version_no", "valid_from as valid_to"
    )
    return versions.join(version_ends, ["campaign", "version_no"], "left").select(
        "campaign",
        "version_no",
        "change_id",
        "valid_from",
        "valid_to",
        "datediff_value",
    )


def get_threshold_changes(changes: DataFrame) -> DataFrame:
    """Return the edits that changed a campaign's threshold from one parseable value to another."""
    edits = with_datediff(get_rule_changes(changes), "new_value").select(
        "change_id",
        "campaign",
        "changed_ts",
        F.col("datediff_value").alias("new_threshold"),
    )
    return (
        with_previous_value(
            edits, "new_threshold", keys=["campaign"], time="changed_ts"
        )
        .withColumn("old_threshold", F.col("previous.new_threshold"))
        .filter(F.col("old_threshold") != F.col("new_threshold"))
        .select("change_id", "campaign", "changed_ts", "old_threshold", "new_threshold")
    )


def measure_change_effects(
    changes: DataFrame, hits: DataFrame, window_micros: int = WEEK
) -> DataFrame:
    """Count distinct sessions in the ``window_micros`` before and after each threshold change."""
    threshold_changes = materialized(get_threshold_changes(changes))
    timestamped_hits = filter_countable_hits(hits).filter(F.col("hit_ts").isNotNull())
    timestamped_hits = timestamped_hits.select(
        "campaign", "session_key", epoch_micros("hit_ts").alias("at")
    )
    regular, skewed = split_by_key_frequency(threshold_changes, "campaign")
    counts = _count_by_join(
        _build_comparison_periods(regular, window_micros),
        timestamped_hits,
        window_micros,
    )
    if skewed is not None:
        counts = counts.unionByName(
            _count_by_sweep(
                _build_comparison_periods(skewed, window_micros),
                timestamped_hits,
                window_micros,
            )
        )
    is_after = F.col("is_after")
    sessions = F.col("sessions")
    pivoted_counts = counts.groupBy("change_id").agg(
        F.max(F.when(~is_after, sessions)).alias("sessions_before"),
        F.max(F.when(is_after, sessions)).alias("sessions_after"),
    )
    return threshold_changes.join(pivoted_counts, "change_id", "left").fillna(0)


def _build_comparison_periods(
    threshold_changes: DataFrame, window_micros: int
) -> DataFrame:
    """Return the ``start`` of the periods before and after each change, one row per period."""
    start = epoch_micros("changed_ts") - F.when(F.col("is_after"), 0).otherwise(
        window_micros
    )
    periods = threshold_changes.withColumn("is_after", F.explode(F.lit([False, True])))
    return periods.select("change_id", "campaign", "is_after", start.alias("start"))


def _count_by_join(
    periods: DataFrame, hits: DataFrame, window_micros: int
) -> DataFrame:
    return (
        join_dimension(hits, periods, "campaign")
        .filter((F.col("at") - F.col("start")).between(0, window_micros - 1))
        .groupBy("change_id", "is_after")
        .agg(F.count_distinct("session_key").alias("sessions"))
    )


def _count_by_sweep(
    periods: DataFrame, hits: DataFrame, window_micros: int
) -> DataFrame:
    campaigns = materialized(get_campaign_names(periods))
    deltas = _build_session_deltas(
        join_dimension(hits, campaigns, "campaign", "left_semi"), window_micros
    )
    timeline = periods.withColumnRenamed("start", "at").unionByName(
        deltas, allowMissingColumns=True
    )
    running_counts = with_running_aggregate(
        timeline,
        "sessions",
        F.sum,
        F.zeroifnull("step"),
        keys=["campaign"],
        position=F.col("at"),
    )
    return running_counts.select("change_id", "is_after", "sessions").dropna()


def _build_session_deltas(hits: DataFrame, window_micros: int) -> DataFrame:
    """Return +1/-1 deltas whose running sum counts the sessions in the window starting at ``at``.

    A session falls in every window that starts within one window length before any of its hits.
    Hits are grouped into fixed time buckets of that length. Each bucket yields one contiguous
    interval of window starts, which is trimmed to avoid overlapping the previous bucket's interval.
    """
    session_window = Window.partitionBy("campaign", "session_key").orderBy("slot")
    interval_start = (
        F.greatest(F.col("first") - window_micros, F.lag("last").over(session_window))
        + 1
    )
    return (
        hits.groupBy(
            "campaign",
            "session_key",
            floor_div(F.col("at"), window_micros).alias("slot"),
        )
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .withColumn("opens", interval_start)
        .selectExpr("campaign", "stack(2, opens, 1, last + 1, -1) as (at, step)")
    )


def check_throttle_compliance(
    hits: DataFrame, changes: DataFrame, audience: DataFrame
) -> DataFrame:
    """Count total hits, checked hits and throttle violations per campaign.

    A hit is checked only if the member's age is known and the rule in effect has exactly one
    clause, which must be evaluable.
    """
    timestamped_hits = hits.filter(
        F.col("campaign").isNotNull() & F.col("hit_ts").isNotNull()
    )
    single_clause = F.when(F.size("clauses") == 1, F.get("clauses", 0))
    throttles = (
        get_rule_changes(changes)
        .withColumn("clauses", clauses.clauses("new_value"))
        .select(
            "campaign",
            F.col("changed_ts").alias("hit_ts"),
            F.when(clauses.is_evaluable(single_clause), single_clause).alias("clause"),
        )
    )
    # Count hits per campaign and per member in one pass. Both joins use these to detect skew.
    keys = ["campaign", "member_id"]
    counts = materialized(
        timestamped_hits.groupingSets([[key] for key in keys], *keys).count()
    )
    campaign_counts, member_counts = (
        counts.select(key, "count").dropna() for key in keys
    )
    member_hits = timestamped_hits.select("campaign", "hit_ts", "member_id").dropna()
    hits_with_age = (
        join_dimension(
            member_hits,
            get_birth_dates(audience),
            "member_id",
            key_counts=member_counts,
        )
        .select(
            "campaign", "hit_ts", F.datediff("hit_ts", "date_of_birth").alias("age")
        )
        .filter(F.col("age") >= 0)
    )
    is_violation = ~clauses.evaluate_clause(F.col("clause"), F.col("age"))
    compliance_counts = (
        as_of_join(
            hits_with_age,
            throttles,
            "clause",
            key="campaign",
            time="hit_ts",
            key_counts=campaign_counts,
        )
        .groupBy("campaign")
        .agg(
            F.sum("copies").alias("checked_hits"),
            F.sum(F.when(is_violation, F.col("copies"))).alias("violations"),
        )
    )
    totals = campaign_counts.withColumnRenamed("count", "hit_rows")
    return totals.join(compliance_counts, "campaign", "left").fillna(0)


def get_last_updates(
    changes: DataFrame, hits: DataFrame, report_date: date
) -> DataFrame:
    """Return each campaign's last edit before the report date and the sessions delivered since."""
    cutoff = timestamp_ntz_literal(report_date)
    updates = get_latest_changes(
        changes.filter(F.col("changed_ts") < cutoff).select(
            "campaign", "change_id", "changed_ts", _update_type().alias("update_type")
        )
    )
    last_seen = (
        filter_countable_hits(hits)
        .filter(F.col("hit_ts") < cutoff)
        .groupBy("campaign", "session_key")
        .agg(F.max("hit_ts").alias("hit_ts"))
    )
    sessions_since_update = (
        join_dimension(last_seen, updates, "campaign")
        .filter(F.col("hit_ts") >= F.col("changed_ts"))
        .groupBy("campaign")
        .agg(F.count("*").alias("sessions_since"))
    )
    return (
        updates.withColumn("days_since", F.datediff(F.lit(report_date), "changed_ts"))
        .join(sessions_since_update, "campaign", "left")
        .fillna({"sessions_since": 0})
    )


def _update_type() -> Column:
    setting = F.col("setting")
    assignment_type = F.when(
        F.col("new_value") == UNASSIGNED, "unassignment"
    ).otherwise("assignment")
    return (
        F.when(setting == RULE_SETTING, "pacing change")
        .when(setting == TARGET_SETTING, "target change")
        .when(setting == ASSIGNMENT_SETTING, assignment_type)
        .otherwise("other")
    )


def is_valid_target() -> Column:
    """Check that ``new_value`` is 1 to 18 ASCII digits, or null to delete the custom target."""
    return F.col("new_value").isNull() | F.col("new_value").rlike(r"\A[0-9]{1,18}\z")


def split_target_edits(
    changes: DataFrame, start_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split the distinct custom target edits on or after ``start_date`` into (valid, invalid)."""
    edits = changes.filter(
        (F.col("setting") == TARGET_SETTING)
        & (F.col("changed_ts") >= timestamp_ntz_literal(start_date))
    ).distinct()
    return edits.filter(is_valid_target()), edits.filter(~is_valid_target())


def upsert_targets(custom_targets: DataFrame, valid_edits: DataFrame) -> DataFrame:
    """Apply each campaign's latest edit. ``origin`` is 'kept', 'updated' or 'inserted'."""
    existing_targets = require_unique_campaigns(custom_targets, "custom_targets")
    is_unedited = F.col("change_id").isNull()
    origin = (
        F.when(is_unedited, "kept")
        .when(F.col("custom_target").isNotNull(), "updated")
        .otherwise("inserted")
    )
    return (
        existing_targets.join(get_latest_changes(valid_edits), "campaign", "full")
        .filter(is_unedited | F.col("new_value").isNotNull())
        .select(
            "campaign",
            F.coalesce(try_parse_long(F.col("new_value")), "custom_target").alias(
                "custom_target"
            ),
            "change_id",
            origin.alias("origin"),
        )
    )
