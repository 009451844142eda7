"""Cluster campaigns by their hourly delivery profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.scratch import materialized
from pacekeeper.operators.delivery import filter_countable_hits

# k-means converges to a local optimum, so run it with several seeds and keep the best fit.
SEEDS = (1, 2, 3)


def build_hourly_profiles(hits: DataFrame, min_sessions: int) -> DataFrame:
    """Return each campaign's ``sessions``, ``peak_hour`` and hourly ``shares`` of session starts."""
    hourly_counts_sql = ", ".join(f"count_if(hour = {hour})" for hour in range(24))
    peak_hour = F.array_position("by_hour", F.array_max("by_hour")).cast("int") - 1
    return (
        filter_countable_hits(hits)
        .filter(F.col("hit_ts").isNotNull())
        .groupBy("campaign", "session_key")
        .agg(F.hour(F.min("hit_ts")).alias("hour"))
        .groupBy("campaign")
        .agg(
            F.count("*").alias("sessions"),
            F.expr(f"array({hourly_counts_sql})").alias("by_hour"),
        )
        .filter(F.col("sessions") >= min_sessions)
        .select(
            "campaign",
            "sessions",
            peak_hour.alias("peak_hour"),
            F.transform("by_hour", lambda count: count / F.col("sessions")).alias(
                "shares"
            ),
        )
    )


def daypart_clusters(
    hits: DataFrame, num_clusters: int, min_sessions: int
) -> DataFrame:
    """Assign a ``cluster_id`` by hourly profile to each campaign with at least ``min_sessions``."""
    profiles = materialized(
        build_hourly_profiles(hits, min_sessions).withColumn(
            "shares", array_to_vector("shares")
        )
    )
    # Spark's k-means fails unless there are at least two distinct points.
    if profiles.select("shares").distinct().count() < 2:
        return profiles.drop("shares").withColumn("cluster_id", F.lit(0))
    kmeans = KMeans(
        featuresCol="shares", predictionCol="cluster_id", k=num_clusters, maxIter=50
    )
    models = (kmeans.setSeed(seed).fit(profiles) for seed in SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).drop("shares")
