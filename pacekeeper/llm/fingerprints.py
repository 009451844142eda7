"""Build and compare bottom-k text sketches using built-in Spark functions.

A sketch is the sorted array of the k smallest distinct hashes of a text's word shingles (Broder,
1997; Beyer et al., 2007). Sketches are mergeable: the sketch of a union can be computed from the
sketches of its parts. If a text has fewer than k distinct shingles, the sketch contains all of them
and every estimate is exact. Only sketches built with the same parameters can be combined.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

# Long texts are sketched in chunks of this many shingles, which are then merged.
PART_SHINGLES = 4096

_MAX_HASH = 2**63 - 1


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a text, splitting words on whitespace and preserving case.

    Text shorter than a shingle is treated as one shingle. Null or blank text gives an empty sketch.
    """

    def sketch_words(words: Column) -> Column:
        last_start = F.greatest(F.size(words) - (shingle_words - 1), F.lit(1))

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + (PART_SHINGLES - 1), last_start)
            )
            hashes = F.transform(
                starts, lambda pos: F.xxhash64(F.slice(words, pos, shingle_words))
            )
            return merge(acc, hashes, k)

        empty_sketch = F.array().cast("array<long>")
        merged = F.aggregate(
            F.sequence(F.lit(1), last_start, F.lit(PART_SHINGLES)),
            empty_sketch,
            merge_chunk,
        )
        return F.when(F.size(words) > 0, merged).otherwise(empty_sketch)

    return _bind_once(
        F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), ""), sketch_words
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def estimate_distinct_shingles(sketch_col: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count, unbiased and with relative error about 1 / sqrt(k)."""
    sampled_fraction = (
        _sketch_threshold(sketch_col, k).cast("double") + 2.0**63
    ) / 2.0**64
    return F.when(F.size(sketch_col) < k, F.size(sketch_col)).otherwise(
        (k - 1) / sampled_fraction
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, or return 1 if both are empty."""
    union_size = _count_within_threshold(F.array_union(left, right), left, right, k)
    return F.when(union_size == 0, 1.0).otherwise(
        F.size(F.array_intersect(left, right)) / union_size
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``; 1 if ``query`` is empty.

    Returns null if ``reference`` is so much larger that no ``query`` hash is within its threshold.
    """
    ratio = F.try_divide(
        F.size(F.array_intersect(query, reference)),
        _count_within_threshold(query, query, reference, k),
    )
    return F.when(F.size(query) == 0, 1.0).otherwise(ratio)


def sketch_to_hex(sketch_col: Column) -> Column:
    """Serialize a sketch as a string with 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(F.transform(sketch_col, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    )


def with_sketches(documents: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Add ``sketch`` and ``n_shingles`` columns, replacing any existing columns of those names."""
    sketched = documents.withColumn("sketch", sketch("text", k))
    return sketched.withColumn(
        "n_shingles", estimate_distinct_shingles(F.col("sketch"), k)
    )


def merge_sketches_by_key(
    sketches: DataFrame, *keys: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by ``keys`` and merge the ``sketch`` column, e.g. across the documents of a source.

    Each task keeps only a group's k smallest hashes before the shuffle, so groups can be any size.
    Null keys form their own group. Null and duplicate sketches do not affect the result.
    """
    hashes = sketches.select(
        F.struct(*keys).alias("group"), F.explode_outer("sketch").alias("hash")
    )
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k = hashes.distinct().withColumn("rank", rank).filter(F.col("rank") <= k)
    merged = bottom_k.groupBy("group").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select("group.*", "sketch")


def _sketch_threshold(sketch_col: Column, k: int) -> Column:
    """Return the hash value up to which the sketch contains every shingle of its text."""
    return F.coalesce(F.get(sketch_col, k - 1), F.lit(_MAX_HASH))


def _count_within_threshold(
    hashes: Column, left: Column, right: Column, k: int
) -> Column:
    """Count the ``hashes`` that are at or below the thresholds of both sketches."""
    threshold = F.least(_sketch_threshold(left, k), _sketch_threshold(right, k))
    return _bind_once(
        threshold, lambda limit: F.size(F.filter(hashes, lambda h: h <= limit))
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. In a lambda, Spark would recompute it per element."""
    return F.get(F.transform(F.array(value), func), 0)
