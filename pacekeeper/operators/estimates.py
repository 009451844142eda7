"""Approximate aggregates and samples, for analyses that don't need the pause rule's exact counts.

Distinct counts use theta sketches. A sketch retains the smallest hashes of its input, so it is
exact for small campaigns and is unaffected by input order or duplicates.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekeeper.functions.dates import DAY, SECOND, Period, epoch_micros, month_key
from pacekeeper.operators.delivery import get_campaign_sessions, filter_dated_hits

# A sketch retains up to 2 ** 14 hashes (128 KiB), for a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _build_sketch(column: Column | str) -> Column:
    return F.theta_sketch_agg(column, SKETCH_BITS)


def estimate_sessions(hits: DataFrame, month: Period) -> DataFrame:
    """Return each campaign's exact ``hit_rows`` and estimated lifetime and monthly sessions."""
    monthly_session_key = F.when(month.holds(), F.col("session_key"))
    return (
        hits.filter(F.col("campaign").isNotNull())
        .groupBy("campaign")
        .agg(
            F.count("*").alias("hit_rows"),
            F.theta_sketch_estimate(_build_sketch("session_key")).alias(
                "lifetime_estimate"
            ),
            F.theta_sketch_estimate(_build_sketch(monthly_session_key)).alias(
                "monthly_estimate"
            ),
        )
    )


def build_daily_member_sketches(hits: DataFrame) -> DataFrame:
    """Build a theta sketch of the ``members`` reached per campaign and day."""
    member_hits = hits.filter(
        F.col("campaign").isNotNull() & F.col("member_id").isNotNull()
    )
    return (
        filter_dated_hits(member_hits)
        .groupBy("campaign", "datekey")
        .agg(_build_sketch("member_id").alias("members"))
        .withColumn("month_key", month_key())
    )


def estimate_manufacturer_reach(
    sketches: DataFrame, manufacturers: DataFrame
) -> DataFrame:
    """Estimate distinct members per manufacturer and ``period`` (a month key or 'all')."""
    merged_sketch = F.theta_union_agg("members", SKETCH_BITS)
    periods = F.explode(F.array(F.col("month_key").cast("string"), F.lit("all")))
    return (
        sketches.groupBy("campaign", "month_key")
        .agg(merged_sketch.alias("members"))
        .withColumn("period", periods)
        .groupBy("campaign", "period")
        .agg(merged_sketch.alias("members"))
        .join(manufacturers.dropna(), "campaign")
        .groupBy("manufacturer", "period")
        .agg(
            F.count("*").alias("campaigns"),
            F.theta_sketch_estimate(merged_sketch).alias("members_estimate"),
        )
    )


def compute_load_lag(hits: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Per hit date, count hits loaded over a day late and estimate lag quantiles in seconds."""
    lag = F.col("lag")
    lag_quantiles = F.percentile_approx(
        lag / SECOND, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        hits.filter(F.col("hit_ts").isNotNull())
        .withColumn("lag", epoch_micros("loaded_ts") - epoch_micros("hit_ts"))
        .groupBy(F.to_date("hit_ts").alias("hit_date"))
        .agg(
            F.count("*").alias("hit_rows"),
            F.count_if(lag > DAY).alias("late_rows"),
            lag_quantiles.alias("estimates"),
        )
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def sample_sessions(hits: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return a simple random sample of each campaign's sessions, with a sampling ``weight``.

    The sessions with the lowest seeded hashes are selected. Each task emits only its local
    bottom-k, so a campaign's full set of sessions is never shuffled to a single partition.
    """
    sessions = get_campaign_sessions(hits)
    sample_hash = F.xxhash64(F.lit(seed), "campaign", "session_key")
    hash_window = Window.partitionBy("campaign").orderBy("lot", "session_key")
    sampled_sessions = (
        sessions.withColumn("lot", sample_hash)
        .withColumn("draw", F.row_number().over(hash_window))
        .filter(F.col("draw") <= sample_size)
        .select("campaign", "session_key")
    )
    population_sizes = sessions.groupBy("campaign").agg(
        F.count("*").alias("population")
    )
    weight = F.col("population") / F.least("population", F.lit(sample_size))
    return sampled_sessions.join(population_sizes, "campaign").withColumn(
        "weight", weight
    )
