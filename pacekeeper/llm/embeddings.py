"""Find near-duplicate embeddings by cosine similarity, using LSH and exact verification.

Identical vectors are deduplicated, and each distinct vector is stored with its binary code and
correction factor. Random-hyperplane LSH assigns the vectors to buckets, using enough hash tables
for a pair at the threshold to collide with the target probability. Only the codes are shuffled to
the buckets, where they are used to estimate all pairwise similarities. Pairs whose upper confidence
bound reaches the threshold are joined to their full vectors and verified in double precision.

To handle skew, oversized buckets are split into blocks and each block pair (a tile) is processed
separately. Large candidate clusters within a tile are split again. Tasks emit link counts and a
spanning forest rather than individual pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_dimension
from pacekeeper.cluster.resources import get_shuffle_partitions
from pacekeeper.llm.arrays import to_binary_array, flatten_binary
from pacekeeper.llm.binary_codes import Codes, encode, random_rotation
from pacekeeper.llm.groups import UnionFind, with_component_ids
from pacekeeper.llm.storage import stored
from pacekeeper.llm.texts import Batches

MIN_COSINE = 0.9

# Probability that a pair at the threshold shares no bucket. It is far lower for more similar pairs.
MISS_RATE = 0.001
BUCKET_SIZE = 2048

# Candidate clusters are verified in parts of about PART_SIZE rows. MAX_PARTS caps row replication.
PART_SIZE = 128
MAX_PARTS = 8

_QUERIES_AT_ONCE = 256
_COMPONENTS_AT_ONCE = 1 << 20
_BUCKET = ["dimensions", "table", "bucket"]
_TILE = [*_BUCKET, "low_block", "high_block"]
_PAIRING = [*_TILE, "crowd", "low_part", "high_part"]
_CODED = """node long, dimensions int, buckets array<long>,
    bits binary, factors float, levels binary, steps float"""


class _LshIndex(NamedTuple):
    """LSH index parameters. All random matrices are derived from the seed."""

    min_cosine: float
    tables: int
    bits: int
    seed: int

    def codes(self, vectors: np.ndarray) -> Codes:
        """Normalize and rotate the vectors, then quantize them to binary codes."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return encode(
            unit_vectors @ random_rotation(vectors.shape[1], self.seed), self.seed
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in every hash table."""
        shape = (vectors.shape[1], self.tables * self.bits)
        sign_bits = vectors @ np.random.default_rng(self.seed).normal(size=shape) > 0
        return sign_bits.reshape(len(vectors), self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    bucket_size: int = BUCKET_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Rows are linked if their ``embedding`` cosine similarity is at least ``min_cosine``; there are
    no false positives. Each connected component is identified by its smallest id, which is the one
    kept. Vectors that are null, empty or zero, or contain a null or non-finite element, are never
    linked, nor are vectors of different lengths. Duplicate rows are linked to each other. Rows with
    a null id have no links and a null component, and are kept. Other columns are ignored, and empty
    input produces empty output.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    is_valid = F.col("vec_id").isNotNull() & _is_finite_nonzero(F.col("embedding"))
    digest = F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    digest = digest.cast("struct<low: long, high: long>")
    vectors = stored(
        embeddings.filter(is_valid)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns({"node": F.monotonically_increasing_id(), "digest": digest})
    )
    index = _configure_index(vectors.count(), min_cosine, miss_rate, bucket_size, seed)
    encoded = stored(
        vectors.select("node", "embedding").mapInArrow(
            partial(_encode_vectors, index), _CODED
        )
    )
    tiles = _build_tiles(encoded, block_size=2 * bucket_size)
    prefilter_schema = tiles.withColumns(
        dict.fromkeys(["crowd", "parts"], F.col("node"))
    ).schema
    prefiltered = _grouped(tiles, _TILE).applyInArrow(
        lambda tile: _prefilter_tile(index, tile), prefilter_schema
    )
    candidates = (
        stored(prefiltered)
        .join(vectors.select("node", "copies", "embedding"), "node")
        .join(encoded.select("node", "buckets"), "node")
        .withColumn("buckets", F.slice("buckets", 1, "table"))
    )
    candidate_groups = _grouped(
        _replicate_to_block_pairs(candidates, "part", F.col("parts")), _PAIRING
    )
    edge_schema = "node long, other long, links long"
    edges = stored(
        candidate_groups.applyInArrow(
            lambda tile: _verify_candidates(index, tile), edge_schema
        )
    )
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    results_by_digest = stored(
        with_component_ids(vectors.drop("embedding"), edges)
        .join(link_counts, "node", "left")
        .select("digest", n_links.alias("n_links"), "component_id")
    )
    rows = embeddings.select("vec_id", F.when(is_valid, digest).alias("digest"))
    component_id = F.coalesce("component_id", "vec_id")
    return join_dimension(rows, results_by_digest, "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return is_finite & F.exists(vector, lambda x: x != 0)


def _configure_index(
    count: int, min_cosine: float, miss_rate: float, bucket_size: int, seed: int
) -> _LshIndex:
    """Choose the number of bits from the bucket size, and of hash tables from the miss rate."""
    bits = (max(count - 1, 0) // bucket_size).bit_length()
    collision_prob = (1 - math.acos(min_cosine) / math.pi) ** bits
    tables = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)) if bits else 1
    return _LshIndex(min_cosine, tables, bits, seed)


def _encode_vectors(index: _LshIndex, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            rows = batch.filter(lengths == length)
            vectors = _to_scaled_vectors(rows)
            row_offsets = np.arange(len(rows) + 1)
            buckets = index.buckets(vectors).ravel()
            columns = {
                "node": rows["node"],
                "dimensions": np.full(len(rows), length, np.int32),
                "buckets": pa.ListArray.from_arrays(
                    row_offsets * index.tables, buckets
                ),
                **index.codes(vectors)._asdict(),
            }
            for name in ("bits", "levels"):
                columns[name] = to_binary_array(
                    columns[name], row_offsets * columns[name].shape[1]
                )
            yield pa.record_batch(columns)


def _build_tiles(encoded: DataFrame, block_size: int) -> DataFrame:
    """Emit each vector's codes once per hash table and block pair that it belongs to."""
    bucketed = encoded.select(
        "*", F.posexplode("buckets").alias("table", "bucket")
    ).drop("buckets")
    block_counts = bucketed.groupBy(*_BUCKET).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    with_blocks = join_dimension(
        bucketed, stored(block_counts.filter(F.col("blocks") > 1)), _BUCKET, "left"
    )
    return _replicate_to_block_pairs(
        with_blocks, "block", F.coalesce("blocks", F.lit(1))
    ).drop("blocks")


def _replicate_to_block_pairs(
    rows: DataFrame, block_col: str, num_blocks: Column
) -> DataFrame:
    """Hash rows into ``num_blocks`` blocks and replicate each to every pair including its block."""
    return (
        rows.withColumn(
            block_col, F.pmod(F.xxhash64("node", F.lit(block_col)), num_blocks)
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumn(f"low_{block_col}", F.least(block_col, "partner"))
        .withColumn(f"high_{block_col}", F.greatest(block_col, "partner"))
        .drop("partner")
    )


def _grouped(rows: DataFrame, keys: list[str]) -> GroupedData:
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys).groupBy(
        *keys
    )


def _prefilter_tile(index: _LshIndex, tile: pa.Table) -> pa.Table:
    """Keep the rows in any candidate pair, tagging clusters that are large enough to split."""
    union_find = UnionFind(len(tile))
    for pairs in _iter_candidate_pairs(index, tile):
        union_find.join(*pairs)
    cluster_sizes = np.bincount(union_find.roots)[union_find.roots]
    num_parts = np.minimum(-(-cluster_sizes // PART_SIZE), MAX_PARTS)
    with_clusters = tile.append_column(
        "crowd", [np.where(num_parts > 1, union_find.roots, -1)]
    )
    return with_clusters.append_column("parts", [num_parts]).filter(cluster_sizes > 1)


def _verify_candidates(index: _LshIndex, tile: pa.Table) -> pa.Table:
    """Verify candidate pairs and return the link count and component root of each linked vector.

    To avoid double counting, a pair is counted only in the first hash table where it collides, and
    only in the group that pairs its two parts.
    """
    part_ids = tile["part"].to_numpy()
    is_same_part = tile["low_part"][0] == tile["high_part"][0]
    copies = tile["copies"].to_numpy()
    nodes = tile["node"].to_numpy()
    vectors = _to_scaled_vectors(tile)
    norms = np.linalg.norm(vectors, axis=1)
    link_counts = np.zeros(len(tile), np.int64)
    union_find = UnionFind(len(tile))
    for pairs in _iter_candidate_pairs(index, tile):
        pairs = pairs[:, is_same_part | (part_ids[pairs[0]] != part_ids[pairs[1]])]
        for buckets in _to_matrix(tile["buckets"]).T:
            pairs = pairs[:, buckets[pairs[0]] != buckets[pairs[1]]]
        num_batches = 1 + pairs.shape[1] * vectors.shape[1] // _COMPONENTS_AT_ONCE
        for left, right in np.array_split(pairs, num_batches, axis=1):
            dot_products = np.einsum("pd,pd->p", vectors[left], vectors[right])
            is_match = dot_products / (norms[left] * norms[right]) >= index.min_cosine
            left, right = left[is_match], right[is_match]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_find.join(left, right)
    return pa.table(
        {"node": nodes, "other": nodes[union_find.roots], "links": link_counts}
    ).filter(link_counts > 0)


def _iter_candidate_pairs(index: _LshIndex, tile: pa.Table) -> Iterator[np.ndarray]:
    """Yield batches of row index pairs whose estimated similarity could reach the threshold."""
    low, high = (tile[name][0].as_py() for name in ("low_block", "high_block"))
    query_rows, target_rows = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    bits, levels = (
        flatten_binary(tile[name])[0].reshape(len(tile), -1)
        for name in ("bits", "levels")
    )
    codes = Codes(bits, tile["factors"].to_numpy(), levels, tile["steps"].to_numpy())
    target_codes = codes.take(target_rows)
    estimators = target_codes.estimators()
    thresholds = index.min_cosine - target_codes.margins()
    for start in range(0, len(query_rows), _QUERIES_AT_ONCE):
        query_batch = query_rows[start : start + _QUERIES_AT_ONCE]
        offset = start if low == high else 0
        estimates = codes.take(query_batch).queries() @ estimators[:, offset:]
        rows, columns = np.nonzero(estimates >= thresholds[offset:])
        pairs = np.stack([query_batch[rows], target_rows[offset + columns]])
        yield pairs[:, pairs[0] < pairs[1]] if low == high else pairs


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _to_scaled_vectors(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return float64 vectors, scaled losslessly by a power of two so squaring cannot overflow."""
    vectors = _to_matrix(rows["embedding"]).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
