"""Order the turns within each conversation, even when conversation sizes are heavily skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_dimension
from pacekeeper.llm.ordering import with_global_position
from pacekeeper.llm.storage import stored


def clean_turns(turns: DataFrame) -> DataFrame:
    """Select the turn columns, drop rows without a ``conv_id``, and fill null role and text with ""."""
    df = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    return df.dropna(subset="conv_id").fillna({"role": "", "text": ""})


def with_tiebreaker(turns: DataFrame) -> DataFrame:
    """Add ``tie_break``: role and text for duplicate turn numbers only, to avoid sorting other text."""
    keyed_turns = turns.withColumn("slot", F.struct("conv_id", "turn"))
    duplicate_keys = stored(
        keyed_turns.groupBy("slot").count().filter(F.col("count") > 1)
    )
    tie_break = F.when(F.col("count").isNotNull(), F.struct("role", "text")).alias(
        "tie_break"
    )
    return join_dimension(
        keyed_turns, duplicate_keys, "slot", "left", key_counts=duplicate_keys
    ).select(*turns.columns, tie_break)


def with_turn_depth(turns: DataFrame) -> DataFrame:
    """Replace ``turn`` and ``tie_break`` with a 1-based ``depth`` and the conversation's ``n_turns``.

    Null turn numbers sort first.
    """
    positioned_turns = with_global_position(turns, "conv_id", "turn", "tie_break").drop(
        "turn", "tie_break"
    )
    aggregates = F.min("position").alias("first"), F.count("*").alias("count")
    conv_stats = stored(positioned_turns.groupBy("conv_id").agg(*aggregates))
    return (
        join_dimension(positioned_turns, conv_stats, "conv_id", key_counts=conv_stats)
        .withColumns(
            {"depth": F.col("position") - F.col("first") + 1, "n_turns": F.col("count")}
        )
        .drop("position", "first", "count")
    )
