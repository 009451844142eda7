"""Test near-duplicate vector search against brute force, and binary codes against exact cosines."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pacekeeper.llm import binary_codes, jobs
from pacekeeper.llm import embeddings as search
from pacekeeper.llm.embeddings import find_near_duplicate_vectors
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted_tuples, collect_tuples


def embeddings(spark, rows, kind=pa.float32()):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(kind)})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosines, rng):
    """Return a random unit vector at the given cosine similarity to each input unit vector."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def reference_groups(vectors):
    normalized = l2_normalize(np.array(vectors, np.float64))
    adjacency, labels = normalized @ normalized.T >= 0.9, np.arange(len(vectors))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = min_labels
    degrees = adjacency.sum(axis=1) - 1
    return [
        (key, degrees[key], label, key == label) for key, label in enumerate(labels)
    ]


def test_sample_clusters_match_brute_force(spark, sample):
    vectors = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")[
        "embedding"
    ]
    assert collect_sorted_tuples(
        jobs.compute_embedding_clusters(spark, sample)
    ) == reference_groups(vectors.to_pylist())


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(1500, 100)))
    neighbors = make_vectors_at_cosine(
        base_vectors, rng.uniform(0.89, 0.91, len(base_vectors)), rng
    )
    vectors = np.concatenate([base_vectors, 7 * neighbors]).astype(np.float32)
    result = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors)), bucket_size=100
    )
    actual, expected = np.array(
        [collect_sorted_tuples(result), reference_groups(vectors)]
    )[:, :, 1]
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum() > 1000


def test_counts_exact_and_near_duplicates_across_blocks(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(300, 64)))
    cluster = make_vectors_at_cosine(
        base_vectors[[0] * 300], rng.uniform(0.93, 1, 300), rng
    )
    vectors = rng.permutation(
        np.concatenate([base_vectors, cluster, cluster[[0] * 300]])
    ).astype("f4")
    df = embeddings(spark, enumerate(vectors))
    result = find_near_duplicate_vectors(df, miss_rate=1e-7, bucket_size=40)
    assert collect_sorted_tuples(result) == reference_groups(vectors)


def test_dense_cluster_in_one_block_is_verified_across_tasks(spark, monkeypatch):
    rng = np.random.default_rng(2)
    calls = []
    original_grouped = search._grouped
    monkeypatch.setattr(
        search, "_grouped", lambda *args: calls.append(args) or original_grouped(*args)
    )
    base_vectors = l2_normalize(rng.normal(size=(2000, 64)))
    cluster = make_vectors_at_cosine(
        base_vectors[[0] * 1000], rng.uniform(0.93, 1, 1000), rng
    )
    vectors = np.concatenate([base_vectors, cluster]).astype("f4")
    result = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors)), miss_rate=1e-9
    )
    assert collect_sorted_tuples(result) == reference_groups(vectors)
    (codes_df, _), (candidates_df, group_keys) = calls
    assert not [name for name, kind in codes_df.dtypes if kind.startswith("array")]
    assert (
        max(
            row[-1]
            for row in collect_tuples(candidates_df.groupBy(*group_keys).count())
        )
        < 350
    )


def test_handles_edge_case_vectors_duplicate_rows_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
    ]
    rows += [
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (23, [1.0, 1.0, 0.0]),
        (24, [-1.0]),
    ]
    column_names = ["label", "node", "digest", "n_links", "kept", "copies"]
    df = with_clashing_columns(embeddings(spark, rows, pa.float64()), column_names)
    assert collect_sorted_tuples(find_near_duplicate_vectors(df)) == [
        (None, 0, None, True),
        *((key, 0, key, True) for key in range(12)),
        *((key, 3, 20, key == 20) for key in (20, 20, 21, 22)),
        *((key, 0, key, True) for key in (23, 24)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(find_near_duplicate_vectors(embeddings(spark, []))) == []
    )


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.9])
def test_cosine_estimates_are_unbiased_and_mostly_within_error_margins(cosine):
    pair = np.zeros((2, 48))
    pair[0, 0], pair[1, :2] = 1, [cosine, math.sqrt(1 - cosine**2)]
    errors, margins = [], []
    for seed in range(1500):
        codes = binary_codes.encode(pair @ binary_codes.random_rotation(48, seed), seed)
        errors.append((codes.queries() @ codes.estimators())[1, 0] - cosine)
        margins.append(codes.margins()[0])
    assert abs(np.mean(errors)) < 0.008
    assert np.mean(np.abs(errors) <= margins) >= (1 if cosine == 0.9 else 0.975)
