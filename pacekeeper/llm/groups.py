"""Group near duplicates into connected components, first within each task, then across tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.components import find_connected_components
from pacekeeper.cluster.joins import join_dimension
from pacekeeper.llm.storage import stored


class UnionFind:
    """Disjoint sets over ``range(size)``; ``roots`` maps each element to its set's minimum.

    Tasks emit roots instead of pairs, so a cluster of n near duplicates produces only n rows.
    """

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in the connected component of each ``node``.

    ``edges`` holds its endpoints in the ``node`` and ``other`` columns.
    """
    roots = find_connected_components(edges, "node", "other")
    with_roots = stored(
        join_dimension(nodes, roots, "node", "left").withColumn(
            "root", F.nvl("root", "node")
        )
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return join_dimension(
        with_roots, component_ids, "root", no_larger_than=with_roots
    ).drop("root")
