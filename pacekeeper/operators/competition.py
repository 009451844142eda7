"""Measure session overlap between campaigns and allocate the shared sessions among them."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekeeper.cluster.components import find_connected_components
from pacekeeper.cluster.joins import (
    join_many_to_many,
    join_dimension,
    add_column_suffix,
)
from pacekeeper.cluster.scratch import IterationCheckpointer, materialized
from pacekeeper.functions.numbers import meets_min_ratio
from pacekeeper.functions.pacing import DEFAULT_POLICY, PacingPolicy
from pacekeeper.operators.delivery import get_campaign_sessions

# Sessions with more campaigns than this are treated as kiosk (high fan-out) sessions.
# The threshold affects performance only, not results.
KIOSK_CAMPAIGNS = 32

_PAIR = ["campaign_a", "campaign_b"]
_MEMBERSHIP = ["campaign", "session_key"]


@dataclass(frozen=True)
class SessionIndex:
    """Compact session-to-campaign index with bounded array sizes.

    ``mixes`` has one row per distinct set of ``campaigns`` among regular sessions, with a
    representative session key and the session count as ``weight``. Each set has at most
    ``KIOSK_CAMPAIGNS`` elements. A kiosk session can have any number of campaigns, so ``kiosks``
    stores one row per campaign and session.
    """

    mixes: DataFrame
    kiosks: DataFrame

    @classmethod
    def of(cls, hits: DataFrame) -> SessionIndex:
        """Build the index in a single scan of the hits that have a campaign and a session key."""
        campaign_sessions = materialized(get_campaign_sessions(hits))
        campaigns_per_session = campaign_sessions.groupBy("session_key").count()
        kiosk_counts = materialized(
            campaigns_per_session.filter(F.col("count") > KIOSK_CAMPAIGNS)
        )
        campaign_sets = (
            join_dimension(
                campaign_sessions,
                kiosk_counts,
                "session_key",
                "left_anti",
                key_counts=kiosk_counts,
            )
            .groupBy("session_key")
            .agg(F.sort_array(F.collect_set("campaign")).alias("campaigns"))
            .groupBy("campaigns")
            .agg(
                F.min("session_key").alias("session_key"), F.count("*").alias("weight")
            )
        )
        kiosk_sessions = join_dimension(
            campaign_sessions,
            kiosk_counts,
            "session_key",
            "left_semi",
            key_counts=kiosk_counts,
        )
        return cls(materialized(campaign_sets), materialized(kiosk_sessions))

    def memberships(self) -> DataFrame:
        """Return one row per campaign and session key; ``weight`` counts the sessions it covers."""
        regular_sessions = self.mixes.withColumn(
            "campaign", F.explode("campaigns")
        ).drop("campaigns")
        return regular_sessions.unionByName(self.kiosks.withColumn("weight", F.lit(1)))

    def per_campaign(self) -> DataFrame:
        """Return the number of ``sessions`` per campaign."""
        return (
            self.memberships()
            .groupBy("campaign")
            .agg(F.sum("weight").alias("sessions"))
        )


def compute_campaign_overlap(hits: DataFrame, min_shared: int) -> DataFrame:
    """Return the Jaccard ``overlap`` of campaign pairs sharing at least ``min_shared`` sessions."""
    pairs = _overlaps(SessionIndex.of(hits), min_shared)
    return pairs.withColumn("overlap", F.col("shared_sessions") / F.col("either")).drop(
        "either"
    )


def find_competing_groups(
    hits: DataFrame, min_shared: int, min_overlap: Fraction
) -> DataFrame:
    """Group campaigns into the connected components of the overlap graph.

    An edge joins each pair that meets both ``min_shared`` and ``min_overlap``. Each group is named
    after its first campaign in sort order.
    """
    sessions = SessionIndex.of(hits)
    edges = _overlaps(sessions, min_shared).filter(
        meets_min_ratio(F.col("shared_sessions"), F.col("either"), min_overlap)
    )
    components = find_connected_components(edges, *_PAIR).toDF("campaign", "root")
    group_memberships = join_dimension(
        sessions.memberships(), components, "campaign", "left"
    ).withColumn("group_name", F.coalesce("root", "campaign"))
    campaigns = group_memberships.select("campaign", "group_name").distinct()
    group_sizes = campaigns.groupBy("group_name").agg(F.count("*").alias("group_size"))
    group_sessions = (
        group_memberships.select("group_name", "session_key", "weight")
        .distinct()
        .groupBy("group_name")
        .agg(F.sum("weight").alias("group_sessions"))
    )
    groups = materialized(group_sizes.join(group_sessions, "group_name"))
    return join_dimension(campaigns, groups, "group_name").select(
        "campaign", *groups.columns
    )


def _overlaps(sessions: SessionIndex, min_shared: int) -> DataFrame:
    pairs = _count_shared_sessions(sessions, min_shared)
    session_counts = materialized(sessions.per_campaign())
    for side in "ab":
        pairs = join_dimension(
            pairs, add_column_suffix(session_counts, side), f"campaign_{side}"
        )
    union_size = F.col("sessions_a") + F.col("sessions_b") - F.col("shared_sessions")
    count_cols = ["shared_sessions", "sessions_a", "sessions_b"]
    return pairs.select(*_PAIR, *count_cols, union_size.alias("either"))


def _count_shared_sessions(sessions: SessionIndex, min_shared: int) -> DataFrame:
    """Return exact shared-session counts for the pairs with at least ``min_shared`` in common.

    Prefix filtering avoids a full self-join of the kiosk sessions: each campaign defers its
    ``min_shared - 1`` kiosk sessions with the highest fan-out. A qualifying pair still matches on
    its shared session with the lowest fan-out, which neither campaign can have deferred. The
    deferred sessions are then looked up for the candidate pairs only.
    """
    kiosk_sessions = sessions.kiosks
    fanout_window = Window.partitionBy("campaign").orderBy(
        F.desc("count"), "session_key"
    )
    deferred_sessions = materialized(
        join_dimension(
            kiosk_sessions, kiosk_sessions.groupBy("session_key").count(), "session_key"
        )
        .withColumn("place", F.row_number().over(fanout_window))
        .filter(F.col("place") < min_shared)
        .select(*_MEMBERSHIP)
    )
    prefix_sessions = kiosk_sessions.join(deferred_sessions, _MEMBERSHIP, "left_anti")
    kiosk_pairs = join_many_to_many(
        _as_join_side(prefix_sessions, "a"),
        _as_join_side(prefix_sessions, "b"),
        "session_key",
    )
    candidate_pairs = materialized(
        sessions.mixes.withColumn("campaign_a", F.explode("campaigns"))
        .select("campaign_a", F.explode("campaigns").alias("campaign_b"), "weight")
        .union(kiosk_pairs.select(*_PAIR, F.lit(1)))
        .filter(F.col("campaign_a") < F.col("campaign_b"))
        .groupBy(*_PAIR)
        .agg(F.sum("weight").alias("weight"))
    )

    def match_deferred(deferred_side: str, other_side: str) -> DataFrame:
        pair_sessions = join_dimension(
            candidate_pairs,
            _as_join_side(deferred_sessions, deferred_side),
            f"campaign_{deferred_side}",
        )
        other_sessions = _as_join_side(kiosk_sessions, other_side)
        return join_dimension(
            pair_sessions, other_sessions, other_sessions.columns
        ).select(*_PAIR, "session_key")

    deferred_matches = (
        match_deferred("a", "b").union(match_deferred("b", "a")).distinct()
    )
    return (
        candidate_pairs.union(deferred_matches.select(*_PAIR, F.lit(1)))
        .groupBy(*_PAIR)
        .agg(F.sum("weight").alias("shared_sessions"))
        .filter(F.col("shared_sessions") >= min_shared)
    )


def _as_join_side(memberships: DataFrame, side: str) -> DataFrame:
    return add_column_suffix(memberships, side, keep="session_key")


def allocate_sessions(
    hits: DataFrame,
    targets: DataFrame,
    passes: int,
    policy: PacingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute admission rates that move campaigns toward their goals, at one message per session.

    If the rates of a session's campaigns sum to more than 1, the session is split proportionally.
    Each pass scales every campaign's rate by its goal divided by its expected sessions, capped
    at 1. Single-campaign sessions are never split, so the passes skip them.
    """
    positive_targets = materialized(targets.filter(F.col("target") > 0))
    sessions = SessionIndex.of(
        join_dimension(
            hits.select(*_MEMBERSHIP), positive_targets, "campaign", "left_semi"
        )
    )
    shared_sessions = SessionIndex(
        sessions.mixes.filter(F.size("campaigns") > 1), sessions.kiosks
    )
    rates = positive_targets.join(sessions.per_campaign(), "campaign").withColumn(
        "admit_rate", F.lit(1.0)
    )
    scaled_goal = F.col("admit_rate") * (policy.goal_pct / 100) * F.col("target")
    adjusted_rate = F.least(scaled_goal / F.col("expected_sessions"), F.lit(1.0))
    memberships = materialized(shared_sessions.memberships())
    checkpointer = IterationCheckpointer(hits.sparkSession)
    for _ in range(passes):
        allocation = _with_expected_sessions(checkpointer.save(rates), memberships)
        rates = allocation.withColumn("admit_rate", adjusted_rate).drop(
            "expected_sessions"
        )
    return _with_expected_sessions(checkpointer.save(rates), memberships)


def _with_expected_sessions(rates: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add the ``expected_sessions`` that each campaign gets under the current rates."""
    oversubscribed_sessions = (
        join_dimension(memberships, rates, "campaign")
        .groupBy("session_key")
        .agg(F.sum("admit_rate").alias("load"))
        .filter("load > 1")
    )
    split_totals = (
        join_dimension(
            memberships,
            oversubscribed_sessions,
            "session_key",
            no_larger_than=memberships,
        )
        .groupBy("campaign")
        .agg(F.expr("sum(weight) as divided"), F.expr("sum(weight / load) as parts"))
    )
    available_sessions_sql = "sessions - zeroifnull(divided) + zeroifnull(parts)"
    return rates.join(split_totals, "campaign", "left").selectExpr(
        *rates.columns, f"admit_rate * ({available_sessions_sql}) as expected_sessions"
    )
