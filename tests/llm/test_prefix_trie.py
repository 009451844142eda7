"""Test the prefix trie against a dictionary of all prefixes. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from pacekeeper.cluster import joins
from pacekeeper.llm import centroids, jobs, ordering, prefix_trie
from pacekeeper.llm.prefix_trie import build_trie
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    with_clashing_columns,
    without_broadcasts,
)
from tests.support import make_df, collect_sorted_tuples, collect_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def group_conversations(rows):
    """Return the ordered turns of each conversation, keyed by conversation ID."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        key: [turn[2:] for turn in sorted(turns)]
        for key, turns in conversations.items()
    }


def reference_trie(conversations):
    """Return the expected rows of ``build_trie_report``.

    Nodes are indexed on first visit, so a parent always precedes its children.
    """
    node_indices, nodes = {}, []
    for conv_id, turns in sorted(conversations.items()):
        node = None
        for depth, turn in enumerate([("", ""), *turns]):
            parent = node
            node = node_indices.setdefault((node, turn), len(nodes))
            if node == len(nodes):
                fields = {
                    "parent": parent,
                    "depth": depth,
                    "words": len(turn[1].encode().split()),
                }
                nodes.append(defaultdict(int, fields, members=[], ends=[]))
            nodes[node]["members"].append(conv_id)
        nodes[node]["ends"].append(str(conv_id))
    rows = []
    for node in reversed(nodes):
        leaves = node["leaves"] or 1
        count = len(node["members"])
        saved_words = node["saved"] + (count - 1) * node["words"]
        parent_id = None
        if node["parent"] is not None:
            parent = nodes[node["parent"]]
            parent_id = parent["members"][0]
            for field, increment in (
                ("children", 1),
                ("leaves", leaves),
                ("saved", saved_words),
            ):
                parent[field] += increment
        node_key = node["members"][0], node["depth"]
        digest = hashlib.sha256(",".join(node["ends"]).encode()).hexdigest()
        rows.append(
            (*node_key, parent_id, count, node["children"], leaves, saved_words, digest)
        )
    return sorted(rows, key=lambda row: row[:2])


def assert_matches_reference(spark, rows, **options):
    df = with_clashing_columns(
        make_df(spark, TURNS_SCHEMA, rows), ["depth", "node", "count", "slot"]
    )
    report_df = jobs.build_trie_report(build_trie(df.repartition(3), **options))
    assert collect_sorted_tuples(report_df) == reference_trie(group_conversations(rows))


def generate_branching_conversations(count, seed):
    """Generate conversations with shuffled IDs, each extending a prefix of an earlier one."""
    rng, conversations = random.Random(seed), [[]]
    for _ in range(count):
        base_turns = rng.choice(conversations)
        new_turns = [
            (rng.choice("ab"), "x " * rng.randint(0, 2))
            for _ in range(rng.randint(0, 9))
        ]
        conversations.append(base_turns[: rng.randint(0, 30)] + new_turns)
    keyed_conversations = zip(
        rng.sample(range(-count, count), count + 1), conversations, strict=True
    )
    return [
        (key, 3 * n - 7, *turn)
        for key, turns in keyed_conversations
        for n, turn in enumerate(turns)
    ]


def test_small_trie_has_expected_nodes_ends_and_contents(spark):
    rows = [(key, 0, "user", "hello there") for key in (5, 3, 10)]
    rows += [
        (5, 1, "assistant", "good day"),
        (10, 1, "assistant", "good day"),
        (7, 0, "user", ""),
    ]
    trie = build_trie(
        make_df(spark, TURNS_SCHEMA, rows),
        make_df(spark, "conv_id int", [(9,), (5,), (None,)]),
    )
    joined_df = trie.nodes.join(trie.contents, "turn_key", "left").drop("turn_key")
    assert collect_sorted_tuples(joined_df) == [
        (3, 0, None, 5, 2, 2, 6, None, None),
        (3, 1, 3, 3, 1, 1, 6, "user", "hello there"),
        (5, 2, 3, 2, 0, 1, 2, "assistant", "good day"),
        (7, 1, 3, 1, 0, 1, 0, "user", ""),
    ]
    assert collect_sorted_tuples(trie.ends) == [
        (3, 3, 1),
        (5, 5, 2),
        (7, 7, 1),
        (9, 3, 0),
        (10, 5, 2),
    ]


def test_sample_trie_matches_reference(spark, sample):
    assert_matches_reference(
        spark, collect_tuples(pq.read_table(f"{sample}/conversations.parquet"))
    )


@pytest.mark.parametrize("task_weight", [0, 200, 10**6])
def test_subtree_sums_are_independent_of_component_splits(spark, task_weight):
    assert_matches_reference(
        spark,
        generate_branching_conversations(60 if task_weight == 0 else 400, 1),
        task_weight=task_weight,
    )


def test_deep_conversation_needs_few_decomposition_levels(spark, monkeypatch):
    split_calls, original_split = [], centroids._split
    monkeypatch.setattr(
        centroids,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    monkeypatch.setattr(prefix_trie, "STRETCH_TURNS", 100)
    rows = [(1, n, "user", "again and again") for n in range(16_000)]
    assert_matches_reference(
        spark, [*rows, *((2, *row[1:]) for row in rows[:9000])], task_weight=4000
    )
    assert len(split_calls) == 3


def test_handles_many_duplicate_conversations_and_tied_turns_without_broadcasts(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 50)
    monkeypatch.setattr(ordering, "VALUES_PER_CHUNK", 7)
    rows = [
        (1000 + 37 * key, n, "user", f"common {n}")
        for key in range(300)
        for n in range(3)
    ]
    rows += [(999, None, "user", f"tied {n % 50}") for n in range(400)]
    assert_matches_reference(
        without_broadcasts(spark), rows + generate_branching_conversations(100, 2)
    )


def test_handles_edge_case_tied_duplicate_and_long_turns(spark):
    rows = [
        (key, n, None, text)
        for key in (1, 2**63 - 1)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(2, None, "", text) for text in EDGE_CASE_TEXTS * 2] + [
        (2, -(2**63), "user", "second")
    ]
    rows += [(3, 0, "ab", "c"), (4, 0, "a", "bc"), (None, 0, "user", "nobody's")]
    assert_matches_reference(
        spark, [*rows, *((key, 0, "user", prose(100_000, 1)) for key in (5, 6))]
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [])
