"""Model how delivery responds to throttle changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.functions.pacing import MAX_THROTTLE


def fit_throttle_response(effects: DataFrame) -> DataFrame:
    """Fit a least-squares line for each of tightenings, loosenings and all threshold changes.

    ``x`` is the log ratio of the admitted share after and before a change, and ``y`` is the log
    ratio of sessions, so a slope of 1 means that delivery is proportional to the share. Pauses and
    changes with no delivery before or after are excluded because their log ratios are undefined.
    """
    old_threshold = F.col("old_threshold")
    new_threshold = F.col("new_threshold")
    before = F.col("sessions_before")
    after = F.col("sessions_after")
    direction = F.when(new_threshold > old_threshold, "tighten").otherwise("loosen")
    points = effects.filter(
        (F.greatest(old_threshold, new_threshold) < MAX_THROTTLE)
        & (F.least(before, after) > 0)
    ).select(
        F.explode(F.array(direction, F.lit("all"))).alias("change_set"),
        F.log((100 - new_threshold) / (100 - old_threshold)).alias("x"),
        F.log(after / before).alias("y"),
    )

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    return points.groupBy("change_set").agg(
        F.count("*").alias("changes"),
        F.when(has_variance("x"), F.regr_slope("y", "x")).alias("slope"),
        F.when(has_variance("x"), F.regr_intercept("y", "x")).alias("intercept"),
        F.when(has_variance("x") & has_variance("y"), F.regr_r2("y", "x")).alias(
            "r_squared"
        ),
    )
