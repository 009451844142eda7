"""Connected components of a graph represented as an edge list.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, and long chains
shrink geometrically rather than by one edge per iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_dimension
from pacekeeper.cluster.scratch import IterationCheckpointer


def find_connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` in the edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. Every iteration is checkpointed, so losing an executor
    costs at most one iteration.
    """
    oriented = input_edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    checkpointer = IterationCheckpointer(input_edges.sparkSession)
    edges = checkpointer.save(
        oriented.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _has_converged(edges):
        edges = checkpointer.save(_small_star(_large_star(edges), no_larger_than=edges))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = join_dimension(
        edges, _min_neighbours(edges).toDF("root", "lowest"), "root", "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame, no_larger_than: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_dimension(
        edges, _min_neighbours(edges), "node", no_larger_than=no_larger_than
    )
    return joined.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node points to exactly one root and no root has an outgoing edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.count_if(F.col("side") == 0).alias("outgoing"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("outgoing") > 0) & (F.col("edges") > 1)).isEmpty()
