"""Tests for importance resampling against a pure-Python reference implementation."""

import hashlib
import math
import re
from collections import Counter
from fractions import Fraction
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pacekeeper.llm import jobs, resampling
from pacekeeper.llm.ordering import top_n_condition, with_global_position
from pacekeeper.llm.resampling import (
    HashedNgramFeatures,
    select_sampled_documents,
    importance_resample,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import make_df, collect_sorted_tuples, collect_tuples


def reference_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_buckets(text, ngram_sizes=(1, 2, 3)):
    words = reference_words(text)
    ngrams = (
        words[i : i + size]
        for size in ngram_sizes
        for i in range(len(words) - size + 1)
    )
    return [crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def reference_ranks(rows, target, percent=5):
    doc_buckets = [reference_buckets(text) for _, text in rows]
    raw_counts = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target_counts = Counter(
        bucket for text in target for bucket in reference_buckets(text)
    )
    raw_total = raw_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = (
        (target_counts[i] + 1) * raw_total / ((raw_counts[i] + 1) * target_total)
        for i in range(10_000)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    result = []
    candidates = []
    for (doc_id, text), buckets in zip(rows, doc_buckets, strict=True):
        weight = sum(log_ratios[bucket] for bucket in buckets)
        id_hash = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 4294967296))
        )
        result.append(
            [doc_id, len(buckets), weight, None if doc_id is None else score, None]
        )
        if doc_id is not None and len(reference_words(text)) >= 20:
            candidates.append(result[-1])
    candidates.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, result), key=repr)


def test_sample_ranks_match_reference(spark, sample, sample_documents):
    target = pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist()
    result = jobs.compute_importance_ranks(spark, sample)
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    assert sorted(collect_tuples(result), key=repr) == reference_ranks(
        sample_documents, target
    )


@pytest.mark.parametrize(
    "percent, target", [(50, [prose(30, 2), None]), (100, []), (0, [""])]
)
def test_handles_edge_case_duplicate_and_very_long_rows(spark, percent, target):
    rows = [
        (doc_id, text and f"{text} " * 9) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(-5, prose(150_000, 1)), (None, prose(30, 2)), (2**63 - 1, prose(20, 3))]
    rows += [(20, prose(19, 4)), *[(21, prose(25, 2))] * 12, (21, prose(40, 5))]
    docs_df = with_clashing_columns(
        documents(spark, rows), ["score", "rank", "weighed", "position"]
    )
    result = importance_resample(
        docs_df, documents(spark, enumerate(target)), Fraction(percent, 100)
    )
    assert sorted(collect_tuples(result.drop("row_key")), key=repr) == reference_ranks(
        rows, target, percent
    )


def test_samples_documents_similar_to_target(spark):
    def make_on_topic_text(doc_id):
        return " ".join(f"term{(doc_id + n * n) % 40}" for n in range(60))

    rows = [
        (doc_id, prose(60, doc_id) if doc_id % 20 else make_on_topic_text(doc_id))
        for doc_id in range(400)
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows), ["row", "key", "copies", "row_key"]
    )
    target_df = documents(
        spark, [(doc_id, make_on_topic_text(doc_id)) for doc_id in range(50)]
    )
    sampled_df = select_sampled_documents(
        docs_df, importance_resample(docs_df, target_df)
    )
    assert sampled_df.columns == docs_df.columns
    assert collect_sorted_tuples(sampled_df.select("doc_id", "text")) == rows[::20]


def test_accepts_empty_input_and_rejects_invalid_sample_fraction(spark):
    empty_df = documents(spark, [])
    assert collect_tuples(importance_resample(empty_df, empty_df)) == []
    with pytest.raises(ValueError, match="share"):
        importance_resample(empty_df, empty_df, Fraction(3, 2))


@pytest.mark.parametrize("max_words", [1, 3, 5])
@pytest.mark.parametrize("at_once", [1, 2, 7])
def test_ngrams_spanning_chunk_boundaries_are_counted_once(
    monkeypatch, max_words, at_once
):
    monkeypatch.setattr(resampling, "_WORDS_AT_ONCE", at_once)
    text = f"It's {prose(30, 1)}, A_B"
    actual = [
        bucket
        for _, buckets in HashedNgramFeatures(max_words).of(text.encode())
        for bucket in buckets
    ]
    assert sorted(actual) == sorted(reference_buckets(text, range(1, max_words + 1)))


@pytest.mark.parametrize("count", [0, 1, 14, 20, 43])
def test_top_n_condition_breaks_ties(spark, count):
    rows = [(score, key) for score in (-9, 0, 1, 70) for key in range(-5, 5)] + [
        (90, 2**63 - 1)
    ]
    df = make_df(spark, "score bigint, key bigint", rows)
    is_top_n = top_n_condition(df, [F.col("score"), F.col("key")], count)
    assert collect_sorted_tuples(df.filter(is_top_n)) == rows[:count]


def test_global_position_splits_skewed_value_across_tasks(spark):
    df = spark.range(0, 3000, numPartitions=12).select(
        F.least(F.col("id") % 10, F.lit(2))
    )
    result = with_global_position(df.toDF("value"), "value")
    assert collect_sorted_tuples(result) == [(min(n // 300, 2), n) for n in range(3000)]
    assert max(pq.read_metadata(file).num_rows for file in result.inputFiles()) <= 800
