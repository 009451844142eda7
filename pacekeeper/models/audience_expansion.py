"""Recommend the members a campaign is likely to reach next, using community detection.

Campaigns with overlapping audiences are grouped by modularity-based label propagation on the
bipartite campaign-member graph (Barber and Clark, 2009). A member's score is the share of a
community's campaigns that reached them. All other members are ranked by popularity as a fallback,
so every campaign gets a full list. Each step uses all campaign-member pairs and is linear in their
number, even if one campaign reaches every member or one member sees every campaign.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_dimension, replicate_rows
from pacekeeper.cluster.scratch import IterationCheckpointer, materialized
from pacekeeper.cluster.timeline import with_running_aggregate
from pacekeeper.operators.reach import get_campaign_members

# Each round propagates labels from campaigns to their members and back.
PROPAGATION_ROUNDS = 2

# Kept tiny so that global popularity only matters where there is no community score.
POPULARITY_WEIGHT = 1e-12

_TIEBREAK_BITS = 24


def recommend_members(
    hits: DataFrame, num_recommendations: int, min_members: int
) -> DataFrame:
    """Return the top unreached members for each campaign with at least ``min_members`` members."""
    edges = materialized(get_campaign_members(hits))
    communities = _detect_communities(edges)
    # Over-fetch by the campaign's size, since it may already have reached that many top members.
    eligible_campaigns = communities.filter(F.col("size") >= min_members).select(
        "campaign", "community", (F.col("size") + num_recommendations).alias("ahead")
    )
    candidate_ranks = replicate_rows(eligible_campaigns, "ahead")
    community_ranking = _rank_members(
        join_dimension(edges, communities, "campaign"), "community"
    )
    campaign_counts = materialized(
        communities.groupBy("community").agg(F.count("*").alias("campaigns"))
    )
    community_candidates = join_dimension(
        join_dimension(candidate_ranks, campaign_counts, "community"),
        community_ranking,
        ["community", "ahead"],
        no_larger_than=edges,
    ).withColumn("score", F.col("count") / F.col("campaigns"))
    popular_candidates = join_dimension(
        candidate_ranks, _rank_members(edges), "ahead", no_larger_than=edges
    )
    popular_candidates = popular_candidates.withColumn(
        "score", POPULARITY_WEIGHT * F.col("count")
    )
    score_window = Window.partitionBy("campaign").orderBy(F.desc("score"), "member_id")
    return (
        community_candidates.unionByName(popular_candidates, allowMissingColumns=True)
        .unionByName(edges.withColumn("reached", F.lit(True)), allowMissingColumns=True)
        .groupBy("campaign", "member_id")
        .agg(F.max("score").alias("score"), F.count("reached").alias("reached"))
        .filter(F.col("reached") == 0)
        .select(
            "campaign",
            F.row_number().over(score_window).alias("place"),
            "member_id",
            "score",
        )
        .filter(F.col("place") <= num_recommendations)
    )


def _detect_communities(edges: DataFrame) -> DataFrame:
    """Return each campaign's ``community`` and member count (``size``), starting from singletons."""
    checkpointer = IterationCheckpointer(edges.sparkSession)
    num_edges = edges.count()
    campaign_sizes = edges.groupBy("campaign").agg(F.count("*").alias("size"))
    labels = checkpointer.save(
        campaign_sizes.withColumn("community", F.xxhash64("campaign"))
    )
    for src_col, dst_col in [
        ("campaign", "member_id"),
        ("member_id", "campaign"),
    ] * PROPAGATION_ROUNDS:
        shares = labels.groupBy("community").agg(
            (F.sum("size") / num_edges).alias("share")
        )
        votes = (
            join_dimension(edges, labels.drop("size"), src_col)
            .groupBy(dst_col, "community")
            .count()
        )
        degrees = edges.groupBy(dst_col).agg(F.count("*").alias("size"))
        votes = join_dimension(votes, shares, "community", no_larger_than=labels)
        votes = join_dimension(votes, degrees, dst_col, no_larger_than=edges)
        # Subtract the votes that a community of this size is expected to get by chance.
        modularity_gain = F.round(F.col("count") - F.col("size") * F.col("share"))
        best_community = F.max(F.struct(modularity_gain, "community"))[
            "community"
        ].alias("community")
        labels = checkpointer.save(votes.groupBy(dst_col, "size").agg(best_community))
    return labels


def _rank_members(edges: DataFrame, *partition_cols: str) -> DataFrame:
    """Return each member's campaign ``count`` and 0-based rank (``ahead``), breaking ties by hash."""
    tiebreaker = F.pmod(F.xxhash64("member_id"), F.lit(2**_TIEBREAK_BITS))
    return with_running_aggregate(
        edges.groupBy(*partition_cols, "member_id").count(),
        "ahead",
        F.sum,
        F.lit(1),
        keys=partition_cols,
        position=tiebreaker - F.shiftleft("count", _TIEBREAK_BITS),
        inclusive=False,
        stretch=2 ** (_TIEBREAK_BITS - 8),
    ).fillna(0)
