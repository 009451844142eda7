"""Compute subtree sums for every node of a forest using centroid decomposition.

In each component, the nodes whose subtree weight exceeds half the component's weight form a path
from the root to the centroid. The values at or below the centroid are summed and added to every
node on that path. Removing the centroid leaves components of at most half the weight, which are
processed recursively. Each node therefore contributes to each ancestor exactly once, and the number
of levels is logarithmic regardless of tree depth.

Large components are split with DataFrame operations, one level at a time. Small components are
distributed to tasks, which run the same algorithm on NumPy arrays.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_dimension
from pacekeeper.llm.small_groups import map_groups
from pacekeeper.llm.storage import stored

# Components up to this weight are processed within a single task. Only affects performance.
TASK_WEIGHT = 1024

_NODES_AT_ONCE = 10_000


def compute_subtree_sums(
    nodes: DataFrame,
    paths: DataFrame,
    values: Sequence[str],
    task_weight: int = TASK_WEIGHT,
) -> DataFrame:
    """Return each ``node`` with the long columns ``values`` summed over its subtree, inclusive.

    ``nodes`` must also contain ``parent``, ``top`` (the tree's root), ``path`` (any path from the
    root through the node) and ``weight`` (the subtree weight, to which each node adds at least 1).
    ``paths`` lists the edges of each ``path`` as ``parent`` and ``node``.
    """
    components = nodes.select("top", "node", "parent", "path", "weight", *values)
    partial_sums = []
    small_components = []
    weight_limit = 0
    while not (
        oversized := _find_oversized_components(components, weight_limit)
    ).isEmpty():
        with_totals = join_dimension(
            components, oversized.drop("count"), "top", "left", key_counts=oversized
        )
        small_components.append(
            with_totals.filter(F.col("total").isNull()).drop("total")
        )
        level_sums, components = _split(
            with_totals.dropna(subset="total"), oversized, paths, values
        )
        partial_sums.append(level_sums)
        weight_limit = task_weight
    remaining = reduce(DataFrame.unionByName, small_components, components).withColumn(
        "top", F.xxhash64("top")
    )
    output_schema = nodes.select("node", *values).schema.toNullable()
    local_sums = map_groups(
        remaining,
        "top",
        partial(_centroid_decompose, values),
        output_schema,
        _NODES_AT_ONCE,
    )
    sum_exprs = (F.sum(name).alias(name) for name in values)
    return (
        reduce(DataFrame.union, partial_sums, local_sums)
        .groupBy("node")
        .agg(*sum_exprs)
    )


def _find_oversized_components(components: DataFrame, weight_limit: int) -> DataFrame:
    size_exprs = F.max("weight").alias("total"), F.count("*").alias("count")
    return stored(
        components.groupBy("top").agg(*size_exprs).filter(F.col("total") > weight_limit)
    )


def _split(
    nodes: DataFrame, sizes: DataFrame, paths: DataFrame, values: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split components at their centroids; return the partial sums and remaining components."""
    on_path = 2 * F.col("weight") > F.col("total")
    centroid_exprs = F.min_by("node", "weight").alias("centroid"), F.min(
        "weight"
    ).alias("cut_weight")
    centroids = stored(nodes.filter(on_path).groupBy("top").agg(*centroid_exprs))
    edges = paths.select(
        "path", F.col("parent").alias("centroid"), F.col("node").alias("branch")
    )
    branches = stored(
        join_dimension(edges, centroids.select("centroid"), "centroid", "left_semi")
    )
    with_centroids = join_dimension(nodes, centroids, "top", key_counts=sizes)
    with_branches = stored(
        join_dimension(with_centroids, branches, ["path", "centroid"], "left")
    )

    is_centroid = F.col("node") == F.col("centroid")
    is_descendant = F.col("branch").isNotNull() & ~on_path
    centroid_subtrees = with_branches.filter(is_centroid | is_descendant).groupBy("top")
    totals = centroid_subtrees.agg(*(F.sum(name).alias(name) for name in values))
    path_nodes = with_branches.filter(on_path).select("top", "node")
    level_sums = join_dimension(
        path_nodes, totals, "top", no_larger_than=centroids, key_counts=sizes
    )
    remaining = with_branches.filter(~is_centroid).select(
        F.when(is_descendant, F.col("branch")).otherwise(F.col("top")).alias("top"),
        "node",
        "parent",
        "path",
        (F.col("weight") - F.when(on_path, F.col("cut_weight")).otherwise(0)).alias(
            "weight"
        ),
        *values,
    )
    return level_sums.select("node", *values), remaining


def _centroid_decompose(
    values: Sequence[str], nodes: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Decompose whole components in memory. Removed centroids stay in the arrays with weight 0."""
    indices = np.arange(len(nodes))
    parents = (
        pc.index_in(nodes["parent"], nodes["node"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    parents = np.where(parents < 0, indices, parents)
    weights = nodes["weight"].to_numpy().copy()
    node_values = np.column_stack([nodes[name].to_numpy() for name in values])
    sums = np.zeros_like(node_values)
    roots = _find_roots(parents)
    while (on_path := 2 * weights > weights[roots]).any():
        is_centroid = on_path.copy()
        is_centroid[parents[on_path & (parents != indices)]] = False
        parents = np.where(is_centroid | is_centroid[parents], indices, parents)
        next_roots = _find_roots(parents)
        in_centroid_subtree = is_centroid | (next_roots != roots)
        totals = np.zeros_like(node_values)
        cut_weights = np.zeros_like(weights)
        np.add.at(totals, roots[in_centroid_subtree], node_values[in_centroid_subtree])
        cut_weights[roots[is_centroid]] = weights[is_centroid]
        sums[on_path] += totals[roots[on_path]]
        weights[on_path] -= cut_weights[roots[on_path]]
        roots = next_roots
    yield from pa.table([nodes["node"], *sums.T], ["node", *values]).to_batches()


def _find_roots(parents: np.ndarray) -> np.ndarray:
    """Find each node's root by pointer jumping. A root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents
