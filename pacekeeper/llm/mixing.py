"""Resample the sources of a corpus to target weights using systematic sampling.

All documents in a source have the same expected copy count: the source's target divided by its
size. Expected counts are accumulated per source from a random offset, and a document is sampled
once for each integer boundary that its interval of the running sum crosses. Documents are ordered
by size, so the sampled word count differs from the target by less than the source's largest
document.

The sums are exact, so results do not depend on partitioning. Only ids and sizes are shuffled, and
no single task has to process an entire large source or a large number of sources.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_dimension
from pacekeeper.cluster.resources import get_shuffle_partitions
from pacekeeper.cluster.timeline import with_running_aggregate
from pacekeeper.llm.copies import replicate_documents, row_key
from pacekeeper.llm.ordering import with_global_position
from pacekeeper.llm.storage import stored
from pacekeeper.llm.texts import count_words

MAX_COPIES = 2

# Expected copy counts are fixed-point integers, with this many units per copy.
_FIXED_POINT_SCALE = 10**12


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``copies`` of each row for a mix of ``scale`` times the corpus word count.

    ``weights`` maps each ``source`` to a ``weight``. A source's ``target`` is capped at
    ``max_copies`` times its ``source_size``, and the excess is redistributed by weight among the
    other sources, up to their own caps. Each output row also has its ``doc_id``, ``source``,
    ``row_key``, word count (``size``) and sampled word count (``taken``).

    Texts are counted in full, and a null text has zero words. A null source is treated like any
    other. Sources without a positive weight are not sampled, and duplicate weight entries are
    summed. Duplicate rows and rows with a null id are treated as separate documents. Ties in size
    are broken by a hash of the row and ``seed``. Other columns are ignored, and empty input
    produces empty output.
    """
    if scale < 0 or max_copies < 1:
        raise ValueError("scale can't be negative, and max_copies must be at least 1")
    size = count_words("text").alias("size")
    doc_sizes = stored(
        documents.select(F.col("doc_id").cast("long"), _origin(), size, _row_key())
    )
    sources = _with_targets(_join_source_weights(doc_sizes, weights), scale, max_copies)
    ordered = with_global_position(
        doc_sizes, "origin.source", "size", F.xxhash64(F.lit(seed), "doc_id", "row_key")
    )
    sampling_rate = F.zeroifnull(F.try_divide("target", "source_size"))
    expected_copies = F.round(sampling_rate * _FIXED_POINT_SCALE).cast("decimal(28, 0)")
    running_totals = with_running_aggregate(
        join_dimension(ordered, sources, "origin", key_counts=sources),
        "reached",
        F.sum,
        expected_copies,
        keys=["origin"],
        position=F.col("position"),
        stretch=doc_sizes.count() // get_shuffle_partitions(documents.sparkSession) + 1,
    )
    end = F.pmod(F.xxhash64(F.lit(seed), "origin"), F.lit(_FIXED_POINT_SCALE)) + F.col(
        "reached"
    )
    copies = _whole_copies(end) - _whole_copies(end - expected_copies)
    return running_totals.withColumn("copies", copies).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "origin.source",
        "copies",
        "row_key",
    )


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its copy count from ``plan_mix``, preserving all columns."""
    return replicate_documents(documents, plan, _row_key())


def assign_round_robin_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = with_global_position(
        stored(documents.select("source").distinct()), F.asc_nulls_last("source")
    )
    weight_index = (F.col("position") % len(weight_cycle)).cast("int")
    return sources.select(
        "source", F.get(F.lit(list(weight_cycle)), weight_index).alias("weight")
    )


def _origin() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct("source").alias("origin")


def _row_key() -> Column:
    return row_key("source", "text")


def _whole_copies(scaled_copies: Column) -> Column:
    return F.call_function("div", scaled_copies, F.lit(_FIXED_POINT_SCALE))


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    decimal_weight = F.col("weight").cast("decimal(28, 12)")
    source_weights = (
        weights.filter(decimal_weight > 0)
        .groupBy(_origin())
        .agg(F.sum(decimal_weight).alias("weight"))
    )
    size_aggs = F.sum("size").alias("source_size"), F.count("*").alias("count")
    sources = (
        doc_sizes.groupBy("origin")
        .agg(*size_aggs)
        .join(source_weights, "origin", "left")
    )
    return stored(sources.fillna({"weight": 0}))


def _with_targets(sources: DataFrame, scale: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` by water-filling, so uncapped sources absorb the excess."""
    weight = F.col("weight")
    size = F.col("source_size")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = words_per_weight * weight >= max_copies * size
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(words_per_weight * weight, max_copies * size)
            )
        words_per_weight = max(
            words_per_weight,
            (scale * total_size - max_copies * capped_size) / float(uncapped_weight),
        )
        prev_num_capped = num_capped
