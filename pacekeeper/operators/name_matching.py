"""Fuzzy-match misspelled campaign names to monitored campaigns.

Two different names have an edit distance of 1 if and only if they become equal after deleting one
character from either name, or the character at the same position from both. Each name is therefore
indexed by itself and by each single-character deletion, so matching needs only an equi-join
instead of a cross join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import repartition_evenly
from pacekeeper.functions.campaigns import normalize_campaign_name
from pacekeeper.functions.text import compact_key
from pacekeeper.operators.campaigns import get_campaign_names, anti_join_campaigns

# Positions are 1-based, so 0 is a sentinel for a name with no character deleted.
_NO_DELETION = 0


def suggest_names(
    monitor_output: DataFrame, source_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Suggest the closest monitored name for each unmonitored campaign name in ``source_dfs``.

    Names are normalized before comparison and match at an edit ``distance`` of 0 or 1. Ties go to
    the stored name that sorts first. Unmatched names get a null suggestion and distance.
    """
    source_names = get_campaign_names(
        reduce(DataFrame.union, (df.select("campaign") for df in source_dfs))
    )
    unknown_names = anti_join_campaigns(source_names, monitor_output).toDF(
        "unknown_name"
    )

    # Names that share a blocking key are equally close to any matching probe, so keep only the first.
    index = (
        _explode_positions(get_campaign_names(monitor_output), "campaign", beyond_end=0)
        .groupBy("position", compact_key(_delete_char_at_position()).alias("rest"))
        .agg(F.min("campaign").alias("campaign"))
    )
    position, name = F.col("position"), F.col("name")
    edit_distance = (position != _NO_DELETION).cast("int")
    probes = _explode_positions(unknown_names, "unknown_name", beyond_end=1).select(
        "unknown_name",
        edit_distance.alias("distance"),
        F.inline(
            F.array(
                _blocking_key(
                    position, _delete_char_at_position()
                ),  # substituted character
                _blocking_key(position, name),  # missing character
                _blocking_key(
                    F.lit(_NO_DELETION), _delete_char_at_position()
                ),  # extra character
            )
        ),
    )
    # Force a sort-merge join: Spark underestimates the index, which is far larger than its source table.
    candidates = probes.join(index.hint("merge"), ["position", "rest"], "left")
    match = F.when(F.col("campaign").isNotNull(), F.struct("distance", "campaign"))
    return (
        candidates.groupBy("unknown_name")
        .agg(F.min(match).alias("best"))
        .select(
            "unknown_name",
            F.col("best.campaign").alias("suggested_campaign"),
            "best.distance",
        )
    )


def _explode_positions(names: DataFrame, column: str, beyond_end: int) -> DataFrame:
    positions = F.explode(
        F.sequence(F.lit(_NO_DELETION), F.length("name") + beyond_end)
    )
    normalized = repartition_evenly(names).withColumn(
        "name", normalize_campaign_name(column)
    )
    return normalized.withColumn("position", positions)


def _delete_char_at_position() -> Column:
    return F.expr("concat(left(name, position - 1), substr(name, position + 1))")


def _blocking_key(position: Column, name_variant: Column) -> Column:
    return F.struct(position.alias("position"), compact_key(name_variant).alias("rest"))
