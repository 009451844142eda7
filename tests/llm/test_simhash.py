"""Tests for SimHash fingerprints and clustering against brute-force reference implementations."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pacekeeper.llm import jobs, simhash
from pacekeeper.llm.vantage_tree import fit_tree
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    collect_dicts,
    with_clashing_columns,
    without_broadcasts,
)
from tests.support import make_df, collect_sorted_tuples, collect_tuples


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius=3):
    """Return the lowest index in each fingerprint's connected component.

    Two fingerprints are adjacent if their Hamming distance is at most ``radius``.
    """
    points = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(points[:, None] ^ points) <= radius
    labels = np.arange(len(points))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(points)).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


def flip_random_bits(fingerprint, num_bits, rng):
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_fingerprints_of_edge_case_and_very_long_texts_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", prose(150_000, 1)]
    fingerprints_df = documents(spark, enumerate(texts)).select(
        "doc_id", simhash.simhash("text")
    )
    assert [
        bits % 2**64 for _, bits in collect_sorted_tuples(fingerprints_df)
    ] == list(map(plain_fingerprint, texts))


def test_sample_clusters_match_all_pairs_reference(spark, sample, sample_documents):
    ids, texts = zip(*sorted(sample_documents), strict=True)
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = [ids[root] for root in reference_components(fingerprints)]
    expected = list(
        zip(ids, (f"{bits:016x}" for bits in fingerprints), component_ids, strict=True)
    )
    assert (
        collect_sorted_tuples(jobs.compute_simhash_clusters(spark, sample)) == expected
    )


@pytest.mark.parametrize("radius, shard_size", [(3, 100), (3, 250), (5, 10_000)])
def test_chains_and_dense_clusters_stay_connected_across_regions_and_shards(
    spark, radius, shard_size
):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(800)]
    fingerprints += [
        flip_random_bits(bits, rng.randint(radius - 1, radius + 1), rng)
        for bits in fingerprints
    ]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(0, 4), rng) for _ in range(1000)
    ]
    for _ in range(60):
        fingerprints.append(flip_random_bits(fingerprints[-1], radius, rng))
    rng.shuffle(fingerprints)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(
        spark, "doc_id bigint, fingerprint bigint", enumerate(signed)
    )
    actual = collect_sorted_tuples(
        simhash.with_hamming_components(fingerprints_df, radius, shard_size)
    )
    assert [component for _, _, component in actual] == reference_components(
        fingerprints, radius
    )


def test_vantage_point_tree_is_balanced_and_prunes_most_leaves():
    points = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    tree, leaves = fit_tree(points, depth=8)
    leaf_ids = tree.home_leaves(points)
    assert (leaf_ids[leaves] == np.arange(256)[:, None]).all()
    assert np.ptp(np.bincount(leaf_ids)) <= 1
    assert len(tree.leaves_near(points, 3, leaf_ids)[0]) < 0.12 * 256 * len(points)


@pytest.mark.parametrize("is_large", [False, True])
def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark, is_large):
    spark = without_broadcasts(spark) if is_large else spark
    text_a, text_b = prose(40, 1), prose(40, 2)
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (7, text_a.encode().upper().decode()),
    ]
    rows += [(None, text_a), (None, text_a), (9, ""), (8, None), (2, text_b)]
    docs_df = with_clashing_columns(documents(spark, rows))
    components_df = simhash.find_near_duplicates(docs_df).select(
        "doc_id", "component_id"
    )
    assert collect_sorted_tuples(components_df) == [
        *[(None, None)] * 2,
        *[(2, 2), (5, 2), (5, 5), (5, 5), (7, 5), (8, 8), (9, 8)],
    ]
    deduplicated = simhash.drop_near_duplicates(docs_df).toArrow()
    assert collect_sorted_tuples(deduplicated.select(["doc_id", "text"])) == [
        *[(None, text_a)] * 2,
        *[(2, text_b), (5, text_a), (8, None)],
    ]
    assert deduplicated.column_names == docs_df.columns
    assert {row["fingerprint"] for row in collect_dicts(deduplicated)} == {
        "fingerprint"
    }


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_empty_and_single_row_inputs_are_unchanged(spark, rows):
    assert collect_tuples(simhash.drop_near_duplicates(documents(spark, rows))) == rows
