"""Build a trie of conversation prefixes to measure the savings from prefix sharing.

A prefix is identified by the sum of its turn hashes, each of which includes the turn's depth. A
running sum therefore yields the ids of all prefixes of a conversation, and no task has to hold the
whole conversation. The collision probability for two distinct prefixes is about 1 in 10 ** 28.
Only text digests are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_dimension
from pacekeeper.cluster.timeline import with_running_aggregate
from pacekeeper.llm.centroids import TASK_WEIGHT, compute_subtree_sums
from pacekeeper.llm.storage import stored
from pacekeeper.llm.texts import count_words
from pacekeeper.llm.turns import clean_turns, with_turn_depth, with_tiebreaker

# Long conversations are summed in buckets of this many turns. This only affects performance.
STRETCH_TURNS = 4096

_LOW_DIGITS = 10**9


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct conversation prefix, rooted at the empty prefix.

    A node is identified by its ``depth`` and the smallest ``conv_id`` among its members, the
    conversations that start with that prefix. ``nodes`` also has ``parent_conv_id``, the
    ``turn_key`` of the prefix's last turn, ``n_convs`` and ``n_children``, plus two subtree totals:
    ``n_leaves`` and ``saved_tokens``, the words saved by storing each turn once instead of once per
    member.

    ``ends`` maps each ``member_id`` to its terminal node, and ``contents`` maps each ``turn_key``
    to its ``role`` and ``text``.
    """

    nodes: DataFrame
    ends: DataFrame
    contents: DataFrame


def build_trie(
    turns: DataFrame, members: DataFrame | None = None, task_weight: int = TASK_WEIGHT
) -> PrefixTrie:
    """Build a prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``, of any length.

    ``members`` can list additional conversations by ``conv_id``; those without turns end at the
    root. Turns are ordered by ``turn``, nulls first, with ties broken by role and text. Duplicate
    rows count as separate turns. A null role or text is treated as empty, and rows with a null id
    are dropped. Other columns are ignored. If there are no conversations, the trie has no root.
    """
    cleaned_turns = clean_turns(turns)
    paths = stored(_build_paths(cleaned_turns, members))
    nodes = stored(
        paths.groupBy("node", "parent", "depth", "turn_key", "words")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.sum(F.col("n_turns") - F.col("depth") + 1).alias("weight"),
        )
        .withColumn("top", _root_node_id())
    )
    forest = nodes.withColumns(
        {
            "path": F.col("conv_id"),
            "n_leaves": (F.col("weight") == F.col("n_convs")).cast("long"),
            "saved_tokens": (F.col("n_convs") - 1) * F.col("words"),
        }
    )
    rollup_cols = ["n_leaves", "saved_tokens"]
    subtree_sums = compute_subtree_sums(
        forest, paths.withColumnRenamed("conv_id", "path"), rollup_cols, task_weight
    )
    child_counts = stored(nodes.groupBy("parent").count())
    parents = nodes.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    enriched_nodes = (
        join_dimension(nodes, parents, "parent", "left", key_counts=child_counts)
        .join(child_counts.withColumnRenamed("parent", "node"), "node", "left")
        .join(subtree_sums, "node")
        .withColumn("n_children", F.zeroifnull("count"))
    )
    last_turns = paths.filter(F.col("depth") == F.col("n_turns"))
    terminal_nodes = last_turns.select(F.col("conv_id").alias("member_id"), "node")
    return PrefixTrie(
        enriched_nodes.select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            *rollup_cols,
            "turn_key"
        ),
        join_dimension(
            terminal_nodes, nodes.select("node", "conv_id", "depth"), "node"
        ).drop("node"),
        cleaned_turns.select(_turn_key(), "role", "text").distinct(),
    )


def _root_node_id() -> Column:
    return F.lit(0).cast("decimal(38, 0)")


def _turn_key() -> Column:
    role_and_text = F.concat(F.sha2("role", 256), "text")
    return F.unhex(F.substring(F.sha2(role_and_text, 256), 1, 32)).alias("turn_key")


def _build_paths(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """Return each conversation's ``node`` and ``parent`` at every ``depth``, starting from 0."""
    digests = stored(
        with_tiebreaker(turns).select(
            "conv_id",
            "turn",
            "tie_break",
            _turn_key(),
            count_words("text").alias("words"),
        )
    )
    high_hash = F.xxhash64("depth", "turn_key")
    low_hash = F.xxhash64("turn_key", "depth")
    turn_hash = high_hash.cast("decimal(19, 0)") * _LOW_DIGITS + low_hash % _LOW_DIGITS
    prefixes = with_running_aggregate(
        with_turn_depth(digests),
        "node",
        F.sum,
        turn_hash,
        keys=["conv_id"],
        position=F.col("depth"),
        stretch=STRETCH_TURNS,
    ).withColumn("parent", F.col("node") - turn_hash)
    conv_rows = digests.select("conv_id", "words")
    if members is not None:
        conv_rows = conv_rows.union(
            members.select(F.col("conv_id").cast("long"), F.lit(None))
        )
    roots = (
        conv_rows.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(F.count("words").alias("n_turns"))
        .withColumns({"depth": F.lit(0), "words": F.lit(0), "node": _root_node_id()})
    )
    return prefixes.unionByName(roots, allowMissingColumns=True)
