"""Tests for the quality classifier, evaluated on held-out labels."""

import math
import zlib
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pacekeeper.llm import byte_network, jobs, quality
from pacekeeper.llm.arrays import flatten_binary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_tuples, collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(words, seed):
    """Generate synthetic, deliberately corrupted text."""
    return prose(words, seed).replace(" ", "### ")


TRAINING_DOCUMENTS = [
    (doc_id, (prose if doc_id % 2 else junk)(60, doc_id)) for doc_id in range(60)
]
TRAINING_LABELS = [(doc_id, doc_id % 2) for doc_id in range(60)]


@pytest.fixture(scope="module")
def network(spark):
    return quality.fit_quality(
        documents(spark, TRAINING_DOCUMENTS),
        make_df(spark, LABELS_SCHEMA, TRAINING_LABELS),
        steps=60,
    )


def test_classifies_held_out_sample_documents_accurately(
    spark, sample, sample_documents
):
    result = collect_by_id(jobs.compute_quality_scores(spark, sample))
    assert len(result) == len(sample_documents)
    for doc_id, row in result.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.3) and 0 <= row["score"] <= 1
    labels = collect_tuples(
        pq.read_table(f"{sample}/labels.parquet", columns=["doc_id", "quality"])
    )
    is_correct = [
        result[doc_id]["predicted"] == label
        for doc_id, label in labels
        if result[doc_id]["held_out"]
    ]
    assert np.mean(is_correct) > 0.96


def test_held_out_labels_are_excluded_from_training(
    spark, sample, monkeypatch, network
):
    captured_labels = []
    monkeypatch.setattr(
        quality,
        "fit_quality",
        lambda _, labels: captured_labels.append(labels) or network,
    )
    jobs.compute_quality_scores(spark, sample)
    assert {
        zlib.crc32(str(row[0]).encode()) % 5
        for row in collect_tuples(captured_labels[0])
    } == {1, 2, 3, 4}


def test_training_ignores_row_order_duplicates_nulls_and_extra_columns(spark, network):
    docs_df = documents(
        spark,
        [*TRAINING_DOCUMENTS[::-1], *TRAINING_DOCUMENTS[:9], (None, "x"), (70, None)],
        parts=5,
    )
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*TRAINING_LABELS, *TRAINING_LABELS[:5], (None, 1), (3, None), (70, None)],
    )
    retrained = quality.fit_quality(
        *map(with_clashing_columns, (docs_df, labels_df)), steps=60
    )
    assert all(map(np.array_equal, retrained, network))


@pytest.mark.parametrize(
    "bound, most", [({"sample_rows": 7}, 7), ({"sample_bytes": 3000}, 6)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bound, most):
    monkeypatch.setattr(
        quality, "train_network", lambda data, offsets, labels, *_: len(labels)
    )
    sample_size = quality.fit_quality(
        documents(spark, TRAINING_DOCUMENTS),
        make_df(spark, LABELS_SCHEMA, TRAINING_LABELS),
        **bound,
    )
    assert 0 < sample_size <= most


def test_long_text_is_scored_without_truncation(spark, network):
    good_text = prose(20_000, 1)
    bad_text = junk(20_000, 1)
    docs_df = documents(
        spark,
        enumerate(
            [good_text * 9 + bad_text, good_text + bad_text * 9, *EDGE_CASE_TEXTS]
        ),
    )
    scored_df = docs_df.select("doc_id", quality.quality_score(network, "text"))
    mostly_good, mostly_bad, null_score, empty_score, *edge_case_scores = (
        score for _, score in collect_sorted_tuples(scored_df)
    )
    assert mostly_bad < 0.1 < 0.9 < mostly_good
    assert null_score == pytest.approx(empty_score) and all(
        0 <= score <= 1 for score in [null_score, *edge_case_scores]
    )


def test_chunks_cover_every_convolution_window():
    for size in (5, 255, 256, 257, 496, 497, 1000):
        offsets = np.array([0, size])
        data = np.arange(size) + 1000
        chunk_indices = np.arange(byte_network._chunk_counts(np.array([size]))[0])
        chunks = byte_network._extract_chunks(
            data, offsets, np.zeros_like(chunk_indices), chunk_indices
        )
        width = byte_network.FILTER_BYTES
        assert set(data[: size - width + 1]) <= set(chunks[:, : 1 - width].ravel())


def test_filter_keeps_high_quality_rows_and_preserves_duplicates_and_columns(
    spark, network
):
    good_rows = [(None, prose(80, 100)), (1, prose(80, 101)), (1, prose(80, 101))]
    docs_df = with_clashing_columns(documents(spark, [*good_rows, (2, junk(80, 102))]))
    filtered_df = quality.drop_low_quality(docs_df, network)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df.select("doc_id", "text")) == good_rows


def test_empty_training_set_gives_neutral_scores_and_filter_accepts_empty_input(spark):
    docs_df = documents(spark, TRAINING_DOCUMENTS)
    empty_df = documents(spark, [])
    untrained = quality.fit_quality(empty_df, make_df(spark, LABELS_SCHEMA, []))
    assert set(
        collect_tuples(docs_df.select(quality.quality_score(untrained, "text")))
    ) == {(0.5,)}
    assert collect_tuples(quality.drop_low_quality(empty_df, untrained)) == []


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layers = [
        rng.normal(0, 0.2, layer.shape) for layer in byte_network.init_network(rng)
    ]
    data, offsets = flatten_binary(pa.array([rng.bytes(400), rng.bytes(256)]))
    text_indices = np.array([0, 0, 1])
    labels = np.array([1.0, 0.0])
    chunks = byte_network._extract_chunks(
        data, offsets, text_indices, np.array([0, 1, 0])
    )

    def compute_loss(layer_index, delta):
        perturbed = [
            layer + delta if i == layer_index else layer
            for i, layer in enumerate(layers)
        ]
        scores = byte_network.Network(*perturbed).probabilities(data, offsets)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for layer_index, gradient in enumerate(
        byte_network.Network(*layers).gradient(chunks, text_indices, labels)
    ):
        step = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (
            compute_loss(layer_index, step) - compute_loss(layer_index, -step)
        ) / 2
        assert (gradient * step).sum() == pytest.approx(central_difference, rel=1e-3)


def reference_log_odds(network, chunk):
    """Compute the log-odds of one chunk with a pure-Python forward pass."""
    weights = byte_network.Network(*(layer.tolist() for layer in network))
    embedded = [
        weights.embedding[byte] for byte in [*chunk, *[256] * (256 - len(chunk))]
    ]
    windows = [sum(embedded[start : start + 5], []) for start in range(252)]
    pooled, recurrence = [], 0
    for kernel, bias in zip(zip(*weights.filters), weights.filter_bias, strict=True):
        max_response = max(
            responses := [sum(map(mul, window, kernel)) for window in windows]
        )
        pooled.append(max(max_response + bias, 0))
        recurrence += (
            math.log(sum(response >= max_response - 1e-4 for response in responses))
            / 32**0.5
        )
    units = zip(zip(*weights.hidden), weights.hidden_bias, strict=True)
    hidden = [
        max(sum(map(mul, [*pooled, recurrence], unit_weights)) + bias, 0)
        for unit_weights, bias in units
    ]
    return sum(map(mul, hidden, weights.output)) + weights.output_bias[0]


def test_scores_match_reference_forward_pass():
    rng = np.random.default_rng(1)
    layers = (
        rng.normal(0, 0.2, layer.shape) for layer in byte_network.init_network(rng)
    )
    network = byte_network.Network(*layers)
    expected = []
    texts = [b"", b"ab", b"la " * 100, *map(rng.bytes, (256, 257, 900))]
    for text in texts:
        last_start = max(len(text) - 256, 0)
        log_odds = [
            reference_log_odds(network, text[start : start + 256])
            for start in [*range(0, last_start, 240), last_start]
        ]
        expected.append(1 / (1 + math.exp(-sum(log_odds) / len(log_odds))))
    assert network.probabilities(*flatten_binary(pa.array(texts))) == pytest.approx(
        expected
    )
