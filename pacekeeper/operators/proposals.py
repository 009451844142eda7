"""Propose a throttle for each campaign, and derive rule edits, summaries and diffs from the proposals.

Conflicting forecasts multiply a campaign's rows, so the joins here handle skewed keys.
``key_counts`` provides approximate row counts per key, which avoids computing the input twice to
detect skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_many_to_many, join_dimension
from pacekeeper.functions import clauses, pacing
from pacekeeper.functions.campaigns import is_subscription, is_survey_control
from pacekeeper.functions.pacing import DEFAULT_POLICY, PacingPolicy
from pacekeeper.operators.campaigns import get_analyst_groups, get_campaign_names


def with_datediff(df: DataFrame, rule_column: str = "datediffs") -> DataFrame:
    """Parse the rule's throttle into ``datediff`` (text), ``datediff_value`` and ``datediff_kind``."""
    thresholds = F.col("_thresholds")
    datediff_columns = {
        "datediff": clauses.datediff_label(thresholds),
        "datediff_value": clauses.datediff_value(thresholds),
        "datediff_kind": clauses.datediff_kind(thresholds),
    }
    return (
        df.withColumn("_thresholds", clauses.extract_thresholds(rule_column))
        .withColumns(datediff_columns)
        .drop("_thresholds")
    )


def with_progress(
    forecasts: DataFrame, totals: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Pair forecasts with their campaign's totals. Campaigns that never delivered drop out."""
    progress = totals.select("campaign", "contract_pct", "mtd_pct")
    joined = join_many_to_many(progress, forecasts, "campaign", key_counts=key_counts)
    return joined.select(*forecasts.columns, "contract_pct", "mtd_pct")


def with_raw_proposal(
    df: DataFrame, policy: PacingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``raw_proposal`` by applying the pacing formula to the datediff and the projection."""
    proposal = pacing.raw_proposal(
        F.col("datediff_value"), F.col("projected_pct"), policy
    )
    return df.withColumn("raw_proposal", proposal)


def with_restricted_proposal(
    df: DataFrame, policy: PacingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``restricted_proposal``: the raw proposal clamped, suppressed or replaced with a pause."""
    restricted = pacing.restricted_proposal(
        F.col("raw_proposal"),
        datediff=F.col("datediff_value"),
        kind=F.col("datediff_kind"),
        mtd_pct=F.col("mtd_pct"),
        is_control=is_survey_control(),
        policy=policy,
    )
    return df.withColumn("restricted_proposal", restricted)


def with_exemptions(
    df: DataFrame, maxed_out: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Add ``proposed_datediff``, exempting subscriptions and maxed-out campaigns from throttling."""
    maxed_out_flags = get_campaign_names(maxed_out).withColumn(
        "is_maxed_out", F.lit(True)
    )
    final_proposal = pacing.apply_exemption(
        F.col("restricted_proposal"),
        datediff=F.col("datediff_value"),
        is_exempt=F.col("is_maxed_out") | is_subscription(),
    )
    return (
        join_dimension(df, maxed_out_flags, "campaign", "left", key_counts=key_counts)
        .withColumn("proposed_datediff", final_proposal)
        .drop("is_maxed_out")
    )


def propose_throttles(
    df: DataFrame,
    maxed_out: DataFrame,
    policy: PacingPolicy = DEFAULT_POLICY,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Add the current datediff and all three proposal stages to forecasts with progress columns."""
    raw_proposals = with_raw_proposal(with_datediff(df), policy)
    return with_exemptions(
        with_restricted_proposal(raw_proposals, policy), maxed_out, key_counts
    )


def rule_edits(proposals: DataFrame) -> DataFrame:
    """Build the ``new_rule`` text for each proposal, rounding the threshold down to an integer.

    A rule without a clause has no threshold to replace, so its ``new_rule`` is null and must be
    written manually.
    """
    edits = (
        proposals.select(
            "campaign",
            F.col("datediffs").alias("old_rule"),
            F.floor("proposed_datediff").alias("new_threshold"),
        )
        .dropna(subset="new_threshold")
        .distinct()
        .withColumn("clauses", F.size(clauses.extract_thresholds("old_rule")))
    )
    new_rule = clauses.replace_threshold("old_rule", "new_threshold")
    return edits.withColumn("new_rule", F.when(F.col("clauses") > 0, new_rule))


def summarize_actions(proposals: DataFrame, category_groups: DataFrame) -> DataFrame:
    """Count the ``campaigns`` that each analyst group should keep, pause, tighten or loosen."""
    action = pacing.pacing_action(F.col("proposed_datediff"), F.col("datediff_value"))
    actions = proposals.select("campaign", "category", action.alias("pacing_action"))
    return (
        join_dimension(actions, get_analyst_groups(category_groups), "category", "left")
        .fillna({"group_code": "ungrouped"})
        .groupBy("group_code", "pacing_action")
        .agg(F.count_distinct("campaign").alias("campaigns"))
    )


def diff_proposals(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return proposals present in only one of two runs, with ``change_kind`` 'added' or 'dropped'."""
    key_columns = ["campaign", "proposed_datediff"]
    combined = earlier.select(*key_columns, F.lit(False).alias("is_later")).unionByName(
        later.select(*key_columns, F.lit(True).alias("is_later"))
    )
    return (
        combined.dropna(subset="proposed_datediff")
        .groupBy(*key_columns)
        .agg(
            F.bool_and("is_later").alias("only_later"),
            F.bool_or("is_later").alias("in_later"),
        )
        .filter(F.col("only_later") | ~F.col("in_later"))
        .select(
            *key_columns,
            F.when(F.col("in_later"), "added").otherwise("dropped").alias("change_kind")
        )
    )
