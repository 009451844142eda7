"""Detect near-duplicate documents using SimHash and exact range search in vantage-point trees.

Fingerprints are deduplicated first. A small tree, fitted on a sample, assigns each distinct
fingerprint to a home shard and replicates it as a query (flagged ``visitor``) to any later shards
within its search radius. Each shard indexes its own fingerprints in a tree and streams the queries
through it. The sample only affects load balancing and cannot cause a pair to be missed.

Search cost grows superlinearly with tree size, so millions of fingerprints are first partitioned
into overlapping regions, each with its own shards. Every close pair shares at least one region.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pacekeeper.cluster.joins import fits_broadcast, join_dimension
from pacekeeper.llm.groups import UnionFind, with_component_ids
from pacekeeper.llm.storage import stored
from pacekeeper.llm.texts import Batches, apply_text_udf, to_utf8_bytes, words
from pacekeeper.llm.vantage_tree import VantageTree, fit_tree

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Halving this adds about 60% more cross-shard queries, so it is as large as easily fits in a task.
SHARD_SIZE = 1 << 18
SAMPLE_PER_SHARD = 64
LEAF_SIZE = 128

# With fewer two-shard regions, their overlap would cost more than the smaller trees save.
MIN_REGIONS = 8

_HASH_BATCH_SIZE = 1 << 15
_QUERY_BATCH_SIZE = 32


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of ``text`` as a long column.

    A bit is set if it is set in the XXH64 of over half of the word shingles, counting duplicates.
    Text shorter than a shingle is treated as one shingle. Null or wordless text has fingerprint 0.
    """

    def compute(batches: Batches) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            yield pa.array(
                [_compute_fingerprint(text, shingle_words) for text in texts],
                pa.int64(),
            )

    return apply_text_udf(compute, "long", to_utf8_bytes(text))


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key``, ``fingerprint`` and ``component_id``.

    Fingerprints match if their Hamming distance is at most ``max_distance``, and each connected
    component is labeled with its smallest id. Null and empty texts match each other. Duplicate rows
    are preserved, and ``text_key`` distinguishes texts with the same id. A row with a null id
    matches nothing and has a null component. Other columns are ignored, and empty input produces
    empty output.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    rows = stored(documents.select("doc_id", _text_key(), fingerprint))
    return with_hamming_components(rows, max_distance)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` component.

    All columns are preserved. Duplicate rows are kept once, and rows with a null id are all kept.
    Other texts are shuffled only if the set of keys to drop is too large to broadcast.
    """
    components = find_near_duplicates(documents, shingle_words, max_distance)
    join_keys = ["doc_id", "text_key"]
    grouped = components.groupBy(
        *join_keys, (F.col("doc_id") == F.col("component_id")).alias("is_first")
    )
    is_duplicate = ~F.col("is_first") | (F.col("is_first") & (F.col("count") > 1))
    duplicate_keys = stored(grouped.count().filter(is_duplicate))
    rows = documents.select("doc_id", _text_key(), F.struct("*").alias("row"))
    if not fits_broadcast(duplicate_keys):
        # Deduplicating first also prevents heavily repeated rows from skewing the join.
        distinct_rows = rows.dropna(subset="doc_id").dropDuplicates(join_keys)
        retained = distinct_rows.join(
            duplicate_keys.filter(~F.col("is_first")), join_keys, "left_anti"
        )
        return retained.select("row.*").union(
            documents.filter(F.col("doc_id").isNull())
        )
    retained = rows.join(F.broadcast(duplicate_keys), join_keys, "left_anti")
    if not (repeated_keys := duplicate_keys.filter("is_first")).isEmpty():
        retained = retained.union(
            rows.join(
                F.broadcast(repeated_keys), join_keys, "left_semi"
            ).dropDuplicates(join_keys)
        )
    return retained.select("row.*")


def with_hamming_components(
    rows: DataFrame, max_distance: int = MAX_DISTANCE, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``, which are read repeatedly."""
    has_id = F.col("doc_id").isNotNull()
    by_fingerprint = rows.filter(has_id).groupBy(F.col("fingerprint").alias("node"))
    nodes = stored(by_fingerprint.agg(F.min("doc_id").alias("first_id")))
    labeled_nodes = with_component_ids(
        nodes, _find_spanning_edges(nodes, max_distance, shard_size)
    )
    components = stored(
        labeled_nodes.select(F.col("node").alias("fingerprint"), "component_id")
    )
    return join_dimension(rows, components, "fingerprint", "left").select(
        *rows.columns, F.when(has_id, F.col("component_id")).alias("component_id")
    )


def _text_key() -> Column:
    return F.xxhash64("text").alias("text_key")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    hashes = (
        xxh64_intdigest(shingle, HASH_SEED)
        for shingle in _iter_shingles(text, shingle_words)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def _iter_shingles(text: bytes, size: int) -> Iterator[bytes]:
    word_iter = words(text)
    first_words = list(islice(word_iter, size))
    iterators = tee(chain(first_words, word_iter), len(first_words))
    return map(
        b" ".join,
        zip(
            *(
                islice(iterator, offset, None)
                for offset, iterator in enumerate(iterators)
            )
        ),
    )


def _find_spanning_edges(nodes: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``radius``."""
    num_regions = nodes.count() // (2 * shard_size)
    if num_regions < MIN_REGIONS:
        return _find_edges_in_single_tree(nodes, radius, shard_size)
    # By the pigeonhole principle, a pair within the radius matches exactly on at least one block.
    num_blocks = radius + 1
    block_bits = 64 // max(num_blocks, 2)
    block_values = (
        F.pmod(F.shiftright("node", block * block_bits), 1 << block_bits)
        for block in range(num_blocks)
    )
    region_ids = F.array(
        *(
            value % num_regions * num_blocks + block
            for block, value in enumerate(block_values)
        )
    )
    assignments = nodes.select("node", F.explode(region_ids).alias("region"))
    hot_regions = stored(
        assignments.groupBy("region").count().filter(F.col("count") > 4 * shard_size)
    )
    balanced, skewed = (
        join_dimension(assignments, hot_regions, "region", how, key_counts=hot_regions)
        for how in ("left_anti", "left_semi")
    )
    skewed_edges = _find_edges_in_single_tree(
        stored(skewed.select("node").distinct()), radius, shard_size
    )
    return _find_edges_in_regions(
        balanced, num_regions * num_blocks, _fit_top_tree(nodes, 1), radius
    ).union(skewed_edges)


def _find_edges_in_single_tree(
    nodes: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    if not (num_nodes := nodes.count()):
        return nodes.select("node", F.col("node").alias("other"))
    num_shards = max(
        num_nodes / shard_size, nodes.sparkSession.sparkContext.defaultParallelism
    )
    tree = _fit_top_tree(
        nodes, depth=min(math.ceil(math.log2(num_shards)), num_nodes.bit_length() - 1)
    )
    return _find_edges_in_regions(
        nodes.select("node", F.lit(0).alias("region")), 1, tree, radius
    )


def _fit_top_tree(nodes: DataFrame, depth: int) -> VantageTree:
    sample = (
        nodes.select("node")
        .orderBy(F.xxhash64("node"))
        .limit(SAMPLE_PER_SHARD << depth)
    )
    return fit_tree(_points(sample.toArrow()), depth)[0]


def _find_edges_in_regions(
    points: DataFrame, num_regions: int, tree: VantageTree, radius: int
) -> DataFrame:
    return (
        points.mapInArrow(
            partial(_route_to_shards, tree, radius),
            "shard int, visitor boolean, node long",
        )
        .repartitionById(num_regions << tree.depth, "shard")
        .sortWithinPartitions("visitor")
        .mapInArrow(partial(_search_shard, radius), "node long, other long")
    )


def _points(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["node"].to_numpy().view(np.uint64)


def _split_query_batches(points: np.ndarray) -> list[np.ndarray]:
    return np.split(points, range(_QUERY_BATCH_SIZE, len(points), _QUERY_BATCH_SIZE))


def _route_to_shards(
    tree: VantageTree, radius: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = _points(batch)
        home_leaves = tree.home_leaves(points)
        query_indices, leaves = tree.leaves_near(points, radius, home_leaves)
        shards = batch["region"].to_numpy()[query_indices] << tree.depth | leaves
        columns = [
            shards.astype(np.int32),
            leaves != home_leaves[query_indices],
            points[query_indices].view(np.int64),
        ]
        yield pa.record_batch(columns, ["shard", "visitor", "node"])


def _search_shard(radius: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Index a shard's own points, which sort first, and yield edges among them and from queries."""
    batches = iter(batches)
    local_points = []
    buffered_queries = []
    for batch in batches:
        is_query = batch["visitor"].to_numpy(zero_copy_only=False)
        local_points.append(_points(batch)[~is_query])
        if is_query.any():
            buffered_queries.append(_points(batch)[is_query])
            break
    if not sum(map(len, local_points)):
        return
    index = _ShardIndex(np.concatenate(local_points), radius)
    for queries in chain(buffered_queries, map(_points, batches)):
        yield index.visit(queries)
    yield index.own_links()


class _ShardIndex:
    """A vantage-point tree of fingerprints, with a union-find of the components found so far."""

    def __init__(self, points: np.ndarray, radius: int) -> None:
        self._points, self._radius = points, radius
        self._tree, self._leaves = fit_tree(
            points, (len(points) // LEAF_SIZE).bit_length()
        )
        self._leaf_points = points[self._leaves]
        self._forest = UnionFind(len(points))

    def visit(self, queries: np.ndarray) -> pa.RecordBatch:
        """Return one edge for each query that is within the radius of an indexed point."""
        batch_matches = [
            self._meet(batch, np.zeros(len(batch), np.int64))
            for batch in _split_query_batches(queries)
        ]
        matches = np.concatenate(batch_matches)
        return _to_edge_batch(
            queries[matches >= 0], self._points[matches[matches >= 0]]
        )

    def own_links(self) -> pa.RecordBatch:
        """Return an edge from each non-root indexed point to the root of its component."""
        home_leaves = self._tree.home_leaves(self._points)
        for batch, first_leaves in zip(
            _split_query_batches(self._points), _split_query_batches(home_leaves)
        ):
            self._meet(batch, first_leaves)
        roots = self._points[self._forest.roots]
        return _to_edge_batch(
            self._points[roots != self._points], roots[roots != self._points]
        )

    def _meet(self, queries: np.ndarray, first_leaves: np.ndarray) -> np.ndarray:
        """Union each query's neighbors and return one neighbor index per query, or -1 if none."""
        query_indices, leaves = self._tree.leaves_near(
            queries, self._radius, first_leaves
        )
        distances = np.bitwise_count(
            self._leaf_points[leaves] ^ queries[query_indices, None]
        )
        pairs, slots = np.divmod(
            np.flatnonzero(distances <= self._radius), distances.shape[1]
        )
        query_indices = query_indices[pairs]
        neighbors = self._leaves[leaves[pairs], slots]
        matches = np.full(len(queries), -1)
        matches[query_indices] = neighbors
        self._forest.join(matches[query_indices], neighbors)
        return matches


def _to_edge_batch(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([src.view(np.int64), dst.view(np.int64)], ["node", "other"])
