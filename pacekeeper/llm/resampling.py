"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

Word n-grams from both corpora are hashed into buckets and counted. An array holds each bucket's log
ratio of target to raw probability, and a document's weight is the sum of its features' log ratios.
Adding Gumbel noise and taking the top scores samples without replacement in proportion to the
importance ratios. Logarithms are stored as integer thousandths, so sums are exact in any order.

The texts are scanned twice and never shuffled. The score cutoff is found by binary search on row
counts, and only the sampled rows are sorted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.llm.copies import replicate_documents, row_key
from pacekeeper.llm.ordering import top_n_condition, with_global_position
from pacekeeper.llm.storage import stored
from pacekeeper.llm.texts import (
    Batches,
    map_text_batches,
    apply_text_udf,
    split_batches,
    to_utf8_bytes,
    words,
)

SHARE = Fraction(5, 100)
MIN_WORDS = 20
SEED = 42
LOG_SCALE = 1000

# Every non-alphanumeric ASCII character is a word separator.
_TO_SPACES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
_WORDS_AT_ONCE = 1 << 16
_WEIGHED = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Space-joined n-grams of up to ``max_words`` words, hashed into ``buckets`` with CRC-32."""

    max_words: int = 3
    buckets: int = 10_000

    def of(self, text: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each chunk's word count and the buckets of the n-grams that end in that chunk."""
        word_iter = words(text.translate(_TO_SPACES))
        overlap = []
        while chunk := list(islice(word_iter, _WORDS_AT_ONCE)):
            tokens = overlap + chunk
            spaced_tokens = [b" " + word for word in tokens]
            ngram_hashes = list(map(crc32, tokens))
            checksums = ngram_hashes[len(overlap) :]
            for offset in range(1, self.max_words):
                ngram_hashes = list(map(crc32, spaced_tokens[offset:], ngram_hashes))
                checksums += ngram_hashes[max(len(overlap) - offset, 0) :]
            yield len(chunk), np.fromiter(
                checksums, np.int64, len(checksums)
            ) % self.buckets
            overlap = tokens[max(len(tokens) - self.max_words + 1, 0) :]


TRIGRAMS = HashedNgramFeatures()


def importance_resample(
    documents: DataFrame,
    target: DataFrame,
    share: Fraction = SHARE,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
    features: HashedNgramFeatures = TRIGRAMS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``row_key``.

    Among documents with at least ``min_words`` words, the top ``share`` by score, rounded down, is
    ranked starting at 1. Ties are broken by the smaller id, and all other rows have a null rank.

    Texts are never truncated, and null text has no features. Duplicate rows are counted and ranked
    separately. A row with a null id gets a weight but no score, and is excluded from sampling.
    Other columns are ignored. Empty input produces empty output, and a target with no features is
    treated as a uniform distribution over the buckets.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1")
    weight_stats = compute_importance_weight(
        fit_log_ratios(documents, target, features), "text", features
    )
    scored = stored(
        documents.select(
            F.col("doc_id").cast("long"), row_key("text"), weight_stats.alias("weighed")
        )
        .select(
            "doc_id",
            "row_key",
            "weighed.*",
            F.monotonically_increasing_id().alias("serial"),
        )
        .withColumn("score", F.col("weight") + _gumbel_noise(seed))
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_words") >= min_words)
    sort_keys = [-F.col("score"), *map(F.col, ("doc_id", "row_key", "serial"))]
    candidates = (
        scored.filter(is_eligible)
        .select("score", "doc_id", "row_key", "serial")
        .persist()
    )
    try:
        is_sampled = is_eligible & top_n_condition(
            candidates, sort_keys, math.floor(share * candidates.count())
        )
    finally:
        candidates.unpersist()
    sampled = with_global_position(scored.filter(is_sampled), *sort_keys).withColumn(
        "rank", F.col("position") + 1
    )
    ranked = sampled.unionByName(scored.filter(~is_sampled), allowMissingColumns=True)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "row_key")


def select_sampled_documents(documents: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return the documents ranked by ``importance_resample``, preserving all columns."""
    copy_counts = ranked.withColumn("copies", F.col("rank").isNotNull().cast("long"))
    return replicate_documents(documents, copy_counts, row_key("text"))


def fit_log_ratios(
    documents: DataFrame, target: DataFrame, features: HashedNgramFeatures = TRIGRAMS
) -> np.ndarray:
    """Estimate each bucket's log ratio from all texts in both corpora, with add-one smoothing."""
    raw_counts, target_counts = (
        compute_bucket_counts(texts, features) + 1 for texts in (documents, target)
    )
    ratios = (
        target_counts
        * float(raw_counts.sum())
        / (raw_counts * float(target_counts.sum()))
    )
    return np.array([math.floor(LOG_SCALE * math.log(ratio)) for ratio in ratios])


def compute_bucket_counts(
    texts: DataFrame, features: HashedNgramFeatures = TRIGRAMS
) -> np.ndarray:
    """Count the features of the ``text`` column per bucket."""
    rows = texts.select(to_utf8_bytes("text").alias("text"))
    partial_counts = map_text_batches(
        rows, partial(_count_buckets, features), "bucket long, count long"
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    counts = np.zeros(features.buckets, np.int64)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return counts


def compute_importance_weight(
    log_ratios: np.ndarray, text: Column | str, features: HashedNgramFeatures = TRIGRAMS
) -> Column:
    """Return a struct column with each text's ``n_words``, ``n_features`` and ``weight``."""

    def compute(batches: Batches) -> Iterator[pa.Array]:
        for batch in batches:
            sums = np.zeros((len(batch), len(_WEIGHED)), np.int64)
            for row_sums, text_bytes in zip(sums, batch["text"].to_pylist()):
                for n_words, buckets in features.of(text_bytes):
                    row_sums += n_words, len(buckets), log_ratios[buckets].sum()
            yield pa.StructArray.from_arrays(list(sums.T), _WEIGHED)

    fields = ", ".join(f"{name}: long" for name in _WEIGHED)
    return apply_text_udf(compute, f"struct<{fields}>", to_utf8_bytes(text))


def _count_buckets(
    features: HashedNgramFeatures, batches: Batches
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(features.buckets, np.int64)
    for batch in split_batches(batches):
        for text in batch["text"].to_pylist():
            for _, buckets in features.of(text):
                np.add.at(counts, buckets, 1)
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-LOG_SCALE * F.ln(-F.ln(uniform)))
