"""Find campaigns with similar audiences using MinHash locality-sensitive hashing (LSH).

Similarity is the Jaccard index of two campaigns' member sets. LSH only generates candidate pairs,
which are then verified exactly, so false negatives are possible but false positives are not.
Members shared by many campaigns skew some buckets. Campaigns in those oversized buckets skip the
bucket self-join and go through an exact prefix filter on their rarer members instead.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import (
    join_many_to_many,
    join_dimension,
    add_column_suffix,
)
from pacekeeper.cluster.resources import get_shuffle_partitions
from pacekeeper.cluster.scratch import materialized
from pacekeeper.functions.numbers import meets_min_ratio
from pacekeeper.operators.reach import get_campaign_members

# A pair with similarity s collides in a given band with probability about s * s. With this many
# bands, the false negative rate is about 0.1% at a similarity of 0.3 and negligible above 0.4.
NUM_BANDS = 96

# Maximum bucket size for the self-join. Larger buckets use the prefix filter, so recall is not reduced.
MAX_PAIRED_PER_BUCKET = 16

# Spark codegen only covers aggregations of up to 100 columns, so bands are computed in batches.
_BANDS_PER_BATCH = 16

_CANDIDATE_COLUMNS = ["campaign_a", "size_a", "campaign_b", "size_b"]


def find_similar_audiences(hits: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return campaign pairs whose exact Jaccard similarity is at least ``min_similarity``.

    Candidate generation is approximate, so a few qualifying pairs may be missed.
    """
    members = materialized(get_campaign_members(hits))
    candidates = materialized(find_candidate_pairs(members, min_similarity))
    intersections = (
        join_many_to_many(
            add_column_suffix(members, "a", keep="member_id"), candidates, "campaign_a"
        )
        .join(
            add_column_suffix(members, "b", keep="member_id"),
            ["member_id", "campaign_b"],
            "left_semi",
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return intersections.filter(
        meets_min_ratio(F.col("shared"), union_size, min_similarity)
    ).select(
        "campaign_a", "campaign_b", (F.col("shared") / union_size).alias("similarity")
    )


def _compute_band_buckets(members: DataFrame) -> DataFrame:
    """Return each campaign's audience ``size`` and its LSH ``bucket`` in every band.

    Each band hashes the members and takes the lowest negative and the highest positive value. These
    two min-hashes always come from different members, so a single member present in every campaign,
    such as a kiosk account, cannot put them all in the same bucket.
    """
    bands = range(_BANDS_PER_BATCH)
    hash_exprs = [
        f"xxhash64(batch, {band}, member_id) as hash_{band}" for band in bands
    ]
    bucket_exprs = ", ".join(
        f"xxhash64(batch, {band}, least(min(hash_{band}), 0), greatest(max(hash_{band}), 0))"
        for band in bands
    )
    return (
        # Range partitioning keeps a small campaign in one task, so only one signature is shuffled for it.
        members.repartitionByRange(
            get_shuffle_partitions(members.sparkSession), "campaign", "member_id"
        )
        .withColumn(
            "batch", F.explode(F.lit(list(range(NUM_BANDS // _BANDS_PER_BATCH))))
        )
        .selectExpr("campaign", "batch", *hash_exprs)
        .groupBy("campaign", "batch")
        .agg(
            F.count("*").alias("size"),
            F.expr(f"array({bucket_exprs})").alias("buckets"),
        )
        .select("campaign", "size", F.explode("buckets").alias("bucket"))
    )


def find_candidate_pairs(members: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return candidate campaign pairs for exact verification, with their audience sizes."""
    buckets = materialized(_compute_band_buckets(members))
    bucket_counts = materialized(
        buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    collisions = materialized(
        join_dimension(buckets, bucket_counts, "bucket", key_counts=bucket_counts)
    )
    is_oversized = F.col("count") > MAX_PAIRED_PER_BUCKET
    pairs = _self_join_on(
        collisions.filter(~is_oversized).drop("count"), "bucket"
    ).select(*_CANDIDATE_COLUMNS)
    if not bucket_counts.filter(is_oversized).isEmpty():
        fallback_campaigns = materialized(
            collisions.filter(is_oversized).select("campaign").distinct()
        )
        fallback_members = materialized(
            join_dimension(members, fallback_campaigns, "campaign", "left_semi")
        )
        pairs = pairs.union(_find_prefix_filter_pairs(fallback_members, min_similarity))
    size_cols = ["size_a", "size_b"]
    has_similar_size = meets_min_ratio(
        F.least(*size_cols), F.greatest(*size_cols), min_similarity
    )
    return pairs.filter(has_similar_size).distinct()


def _find_prefix_filter_pairs(
    members: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return a superset of the similar pairs using prefix filtering.

    ``left`` counts a campaign's members with at least a given frequency. Evaluated at the rarest
    member two campaigns share, it is an upper bound on their overlap, so each campaign's most
    frequent members can be skipped.
    """
    member_counts = materialized(members.groupBy("member_id").count())
    members_with_counts = materialized(
        join_dimension(members, member_counts, "member_id", key_counts=member_counts)
    )
    campaign_window = Window.partitionBy("campaign")
    prefix_frequencies = (
        members_with_counts.groupBy("campaign", "count")
        .agg(F.count("*").alias("members"))
        .withColumn("size", F.sum("members").over(campaign_window))
        .withColumn(
            "left", F.sum("members").over(campaign_window.orderBy(F.desc("count")))
        )
        .filter(
            (F.col("count") > 1)
            & meets_min_ratio(F.col("left"), F.col("size"), min_similarity)
        )
    )
    prefixes = join_dimension(
        members_with_counts, materialized(prefix_frequencies), ["campaign", "count"]
    ).drop("count", "members")
    max_overlap = F.least("left_a", "left_b")
    is_candidate = meets_min_ratio(
        max_overlap, F.col("size_a") + F.col("size_b") - max_overlap, min_similarity
    )
    return (
        _self_join_on(materialized(prefixes), "member_id")
        .filter(is_candidate)
        .select(*_CANDIDATE_COLUMNS)
    )


def _self_join_on(df: DataFrame, join_key: str) -> DataFrame:
    pairs = join_many_to_many(
        *(add_column_suffix(df, suffix, keep=join_key) for suffix in "ab"), join_key
    )
    return pairs.filter(F.col("campaign_a") < F.col("campaign_b"))
