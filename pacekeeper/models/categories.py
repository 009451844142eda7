"""Suggest a campaign's therapeutic category from its audience and labels, using naive Bayes.

The model is a table of counts: how many campaigns in each category have each member or label.
Subtracting a campaign's own counts gives exactly the model trained on all other campaigns, so
every prediction is leave-one-out, with no target leakage and no refitting.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_dimension, split_skewed_keys
from pacekeeper.cluster.scratch import materialized
from pacekeeper.cluster.tasks import small_tasks
from pacekeeper.operators.reach import get_campaign_members

# The pseudo-count of campaigns for each member or label, distributed by the category priors.
SMOOTHING = 5


def suggest_categories(
    monitor_output: DataFrame, hits: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return each monitored campaign's ``known_category``, if unambiguous, and a suggested one."""
    campaigns = materialized(_get_known_categories(monitor_output))
    category_sizes = _count_by_category(campaigns).toDF("category", "size")
    categories = materialized(
        category_sizes.withColumn("number", F.monotonically_increasing_id())
    )
    num_labelled = categories.agg(F.sum("size")).first()[0]
    # Without evidence, fall back to the most frequent category. Leaving a campaign out can only
    # demote the top category to second, so two fallbacks suffice.
    top_category_ids = [
        row.number for row in categories.orderBy(F.desc("size"), "category").take(2)
    ]
    fallback_cols = {"numbers": top_category_ids, "counts": [0] * len(top_category_ids)}
    fallback_cols = {
        name: F.lit(values).cast("array<bigint>")
        for name, values in fallback_cols.items()
    }

    with small_tasks(hits):
        # Each campaign also gets one row with a null feature, as a placeholder for its fallbacks.
        features = join_dimension(
            _extract_features(hits, labels), campaigns, "campaign"
        )
        features = materialized(
            features.unionByName(campaigns, allowMissingColumns=True)
        )
        model = materialized(_fit_model(features.dropna(subset="trait"), categories))

        def look_up_evidence(df: DataFrame) -> DataFrame:
            fallbacks = df.filter(F.col("trait").isNull()).withColumns(fallback_cols)
            matched = join_dimension(df.dropna(subset="trait"), model, "trait")
            return matched.unionByName(fallbacks).drop("trait")

        # Evidence is many times larger once exploded, so repartition by campaign first. The few
        # skewed campaigns skip the repartition and are partially aggregated in place.
        non_skewed, *skewed = map(
            look_up_evidence, split_skewed_keys(features, "campaign")
        )
        parts = non_skewed.repartition("campaign"), *skewed
        predictions = reduce(
            DataFrame.union,
            (_predict_categories(part, categories, num_labelled) for part in parts),
        )
        return campaigns.join(materialized(predictions), "campaign", "left")


def _fit_model(features: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each feature's category ids (``numbers``) and the campaign ``counts`` for each."""
    return (
        join_dimension(_count_by_category(features, "trait"), categories, "category")
        .groupBy("trait")
        .agg(F.sort_array(F.collect_list(F.struct("number", "count"))).alias("seen"))
        .select(
            "trait",
            F.col("seen.number").alias("numbers"),
            F.col("seen.count").alias("counts"),
        )
    )


def _predict_categories(
    evidence: DataFrame, categories: DataFrame, num_labelled: int | None
) -> DataFrame:
    """Predict each campaign's ``suggested_category``. A count of 0 in ``evidence`` marks a fallback."""
    exploded_counts = F.inline(F.arrays_zip("numbers", "counts")).alias(
        "number", "count"
    )
    num_other_labelled = F.lit(num_labelled) - F.col("known_category").isNotNull().cast(
        "int"
    )
    weight = F.log1p(F.col("count") / (SMOOTHING * F.col("prior")))
    best_category = F.min_by("category", F.struct(-F.col("score"), "category")).alias(
        "suggested_category"
    )
    return (
        join_dimension(
            evidence.select("campaign", "known_category", exploded_counts),
            categories,
            "number",
        )
        .filter((F.col("count") == 0) | (_leave_one_out_count("count") > 0))
        .withColumn("count", F.greatest(_leave_one_out_count("count"), F.lit(0)))
        .withColumn(
            "prior", F.try_divide(_leave_one_out_count("size"), num_other_labelled)
        )
        .filter(F.col("prior") > 0)
        .groupBy("campaign", "category")
        .agg(
            (
                F.sum(_to_fixed_point(weight)) + _to_fixed_point(F.log(F.max("prior")))
            ).alias("score")
        )
        .groupBy("campaign")
        .agg(best_category)
    )


def _get_known_categories(monitor_output: DataFrame) -> DataFrame:
    min_category = F.min("condition_category")
    max_category = F.max("condition_category")
    valid_rows = monitor_output.dropna(subset="campaign")
    return valid_rows.groupBy("campaign").agg(
        F.when(min_category == max_category, min_category).alias("known_category")
    )


def _extract_features(hits: DataFrame, labels: DataFrame) -> DataFrame:
    """Hash each campaign's members and labels into one feature space."""
    member_features = get_campaign_members(hits).select(
        "campaign", F.xxhash64("member_id").alias("trait")
    )
    label_features = labels.dropna().select(
        "campaign", F.xxhash64("label_category", "label_name")
    )
    return member_features.union(label_features.distinct())


def _count_by_category(df: DataFrame, *group_cols: str) -> DataFrame:
    labelled = df.filter(F.col("known_category").isNotNull())
    return labelled.groupBy(
        *group_cols, F.col("known_category").alias("category")
    ).count()


def _leave_one_out_count(count_col: str) -> Column:
    return F.col(count_col) - F.col("category").eqNullSafe(
        F.col("known_category")
    ).cast("int")


def _to_fixed_point(value: Column) -> Column:
    """Convert to fixed point so that sums are order-independent and near-ties are deterministic."""
    return F.rint(value * 1_000_000).cast("bigint")
