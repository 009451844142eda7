"""Test bottom-k sketches against exact shingle sets."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pacekeeper.llm import fingerprints
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    collect_dicts,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_tuples, collect_tuples


def shingles(text):
    words = (text or "").encode().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def exact_similarity(left, right):
    left, right = shingles(left), shingles(right)
    overlap = len(left & right)
    return (
        overlap / len(left | right) if left | right else 1,
        overlap / len(left) if left else 1,
        len(left),
    )


def estimate_similarity(spark, pairs):
    df = make_df(
        spark,
        "key int, a string, b string",
        ((n, *pair) for n, pair in enumerate(pairs)),
    )
    sketches_df = df.withColumns({name: fingerprints.sketch(name) for name in "ab"})
    a, b = F.col("a"), F.col("b")
    metrics = fingerprints.estimate_jaccard(a, b), fingerprints.estimate_containment(
        a, b
    )
    result = sketches_df.select(
        "key", *metrics, fingerprints.estimate_distinct_shingles(a)
    )
    return [row[1:] for row in collect_sorted_tuples(result)]


def test_estimates_are_exact_for_short_and_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, prose(60, 1), prose(100, 1), "a b c d e " * 500]
    pairs = [(left, right) for left in texts for right in texts]
    assert estimate_similarity(spark, pairs) == [
        exact_similarity(*pair) for pair in pairs
    ]


def test_estimates_are_accurate_and_unbiased_for_long_texts(spark):
    pairs = [
        (prose(2000, n), f"{prose(20 * n, n)} {prose(900, -n - 500)}")
        for n in range(100)
    ]
    actual = np.array(estimate_similarity(spark, pairs))
    expected = np.array([exact_similarity(*pair) for pair in pairs])
    errors = (actual - expected) / [1, 1, 2000]
    assert (np.abs(errors.mean(axis=0)) < 0.025).all()
    assert (errors.std(axis=0) < [0.05, 0.05, 0.11]).all()


def test_containment_in_much_larger_text_is_null(spark):
    ((jaccard, containment, _),) = estimate_similarity(
        spark, [("just one shingle", prose(200_000, 1))]
    )
    assert (jaccard, containment) == (0, None)


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = prose(30_000, 1).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, len(words), 100)
    ]
    df = documents(
        spark, [*chunks, chunks[0], (1, None), (2, " ".join(words)), (None, "")]
    )
    merged = dict(
        collect_tuples(
            fingerprints.merge_sketches_by_key(fingerprints.with_sketches(df), "doc_id")
        )
    )
    assert merged[1] == merged[2] == sorted(set(merged[1])) and merged[None] == []
    assert len(merged[1]) == fingerprints.SKETCH_SIZE


def test_sketching_preserves_columns_without_python_udfs_or_shuffles(spark, capsys):
    df = make_df(
        spark, "doc_id bigint, text string", [(1, "a b"), (None, "a  b"), (2, None)]
    )
    sketches_df = fingerprints.with_sketches(
        with_clashing_columns(df, ["sketch", "hash"])
    )
    result = collect_by_id(
        sketches_df.withColumn("hex", fingerprints.sketch_to_hex(F.col("sketch")))
    )
    assert (
        result[1]["hex"]
        == result[None]["hex"]
        == f"{result[1]['sketch'][0] % 2**64:016x}"
    )
    assert [result[2][name] for name in ("hex", "n_shingles", "hash")] == [
        "",
        0,
        "hash",
    ]
    sketches_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


@pytest.mark.parametrize("rows", [[], [(1, "twice"), (1, "twice")]])
def test_sketching_preserves_row_count(spark, rows):
    assert len(
        collect_dicts(fingerprints.with_sketches(documents(spark, rows)))
    ) == len(rows)
