"""Bin-pack chunks into training sequences using a grouping genetic algorithm.

Chunks are hash-partitioned into pools, each a representative sample of the corpus, at a cost of
about one wasted sequence per pool. The search uses an island model: several islands, each its own
shuffle group, evolve packings of the same pool using only the chunk lengths. After each epoch, an
island's best packing migrates to the next island in a ring. The chunks themselves are shuffled only
once, to be cogrouped with the best packing for their pool.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_dimension
from pacekeeper.cluster.resources import get_shuffle_partitions
from pacekeeper.llm.arrays import sizes_to_offsets
from pacekeeper.llm.grouping_search import Island
from pacekeeper.llm.pieces import SEQUENCE_TOKENS
from pacekeeper.llm.shards import repartition_by_shard
from pacekeeper.llm.storage import stored

_PACKINGS_SCHEMA = pa.schema(
    {
        "pool": pa.int32(),
        "island": pa.int32(),
        "sizes": pa.list_(pa.int32()),
        "packing": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search settings. ``children`` is the number of offspring per island per epoch."""

    pool_size: int = 8192
    islands: int = 4
    epochs: int = 3
    children: int = 30
    seed: int = 0


DEFAULT_SEARCH_CONFIG = SearchConfig()


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    Sequences are contiguous from offset 0 and hold at most ``capacity`` tokens. No pool uses more
    sequences than best-fit decreasing would. Duplicate rows are placed separately, and ties in
    length are broken by row hash. Rows whose length is null or outside 1 to ``capacity`` get nulls.
    Other columns are preserved unless they share a name with an output column, and empty input
    produces empty output.
    """
    chunks = chunks.drop("sequence_id", "offset")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length")).cast(
        "int"
    )
    hashable_cols = (
        f"`{name}`" for name, dtype in chunks.dtypes if "map<" not in dtype
    )
    rows = stored(
        chunks.select(
            F.struct("*").alias("row"),
            valid_length.alias("size"),
            F.xxhash64(*hashable_cols).alias("lot"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    num_pools = max(math.ceil(rows.count() / config.pool_size), 1)
    pooled = _assign_pools(
        rows.filter(F.col("size").isNotNull()), num_pools, config.pool_size
    )
    best_packings = _find_best_packings(
        pooled.filter(F.col("size") < capacity), capacity, config
    )
    unplaced = rows.filter(F.col("size").isNull()).select(
        "row",
        *(F.lit(None).cast("long").alias(name) for name in ("sequence_id", "offset")),
    )
    chunk_groups, packing_groups = (
        repartition_by_shard(df, "pool", num_pools).groupBy("pool")
        for df in (pooled, best_packings)
    )
    placed = chunk_groups.cogroup(packing_groups).applyInArrow(
        _apply_packing, unplaced.schema
    )
    return placed.union(unplaced).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, plus chunk ``offsets`` and ``doc_ids``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        chunks.ids, F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(
            ids.alias("ids"),
            chunks.offset.alias("offsets"),
            chunks.doc_id.alias("doc_ids"),
        )
    )


def _assign_pools(rows: DataFrame, num_pools: int, pool_size: int) -> DataFrame:
    """Assign rows to pools by content hash, salting hot keys with the materialized row id."""
    hot_keys = stored(
        rows.groupBy("lot").count().filter(F.col("count") > pool_size / 8)
    )
    salted_hash = F.xxhash64("lot", F.when(F.col("count").isNotNull(), F.col("serial")))
    pool = F.pmod(salted_hash, F.lit(num_pools)).cast("int").alias("pool")
    return join_dimension(rows, hot_keys, "lot", "left").select(
        pool, "size", "lot", "row"
    )


def _find_best_packings(
    pooled: DataFrame, capacity: int, config: SearchConfig
) -> DataFrame:
    sizes = pooled.groupBy("pool").agg(
        F.sort_array(F.collect_list("size"), False).alias("sizes")
    )
    packings = sizes.select(
        "pool",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        "sizes",
        F.lit(None).cast("array<int>").alias("packing"),
    )
    for epoch in range(config.epochs):
        packings = _run_epoch(packings, capacity, config, epoch)
    best_packing = F.min(F.struct(F.array_max("packing"), "packing"))["packing"]
    return stored(packings.groupBy("pool").agg(best_packing.alias("packing")))


def _run_epoch(
    packings: DataFrame, capacity: int, config: SearchConfig, epoch: int
) -> DataFrame:
    """Evolve each island and migrate a copy of its best packing to the next island."""

    def evolve(population: pa.Table) -> pa.Table:
        pool = population["pool"][0].as_py()
        island_id = population["island"][0].as_py()
        sizes = population["sizes"][0].values.to_numpy()
        island = Island(
            sizes.astype(np.int64), capacity, [config.seed, pool, island_id, epoch]
        )
        input_packings = [
            packing.values.to_numpy() for packing in population["packing"].drop_null()
        ]
        # Sort so that a retried task produces the same offspring regardless of input row order.
        parents = sorted(input_packings, key=np.ndarray.tobytes) or island.founders()
        fittest = [
            packing.astype(np.int32)
            for packing in island.evolve(parents, config.children)
        ]
        target_islands = [island_id] * len(fittest) + [(island_id + 1) % config.islands]
        columns = [
            [pool] * len(target_islands),
            target_islands,
            [sizes] * len(target_islands),
            [*fittest, fittest[0]],
        ]
        return pa.table(columns, schema=_PACKINGS_SCHEMA)

    islands = packings.repartition(
        get_shuffle_partitions(packings.sparkSession), "pool", "island"
    )
    return islands.groupBy("pool", "island").applyInArrow(
        evolve, packings.schema.toNullable()
    )


def _apply_packing(rows: pa.Table, best: pa.Table) -> pa.Table:
    """Apply a pool's packing to its rows. Full chunks skip the search and get a sequence each."""
    sizes = rows["size"].to_numpy()
    bins = best["packing"][0].values.to_numpy() if len(best) else np.empty(0, np.int32)
    num_full = len(rows) - len(bins)
    bins = np.concatenate([np.arange(num_full), num_full + bins])
    bin_order = np.argsort(bins, kind="stable")
    row_order = np.lexsort((rows["lot"].to_numpy(), -sizes))[bin_order]
    bins = bins[bin_order]
    pool_offsets = sizes_to_offsets(sizes[row_order])[:-1]
    sequence_ids, offsets = np.empty((2, len(rows)), np.int64)
    sequence_ids[row_order] = rows["pool"][0].as_py() << 32 | bins
    offsets[row_order] = pool_offsets - pool_offsets[np.searchsorted(bins, bins)]
    return pa.table(
        {"row": rows["row"], "sequence_id": sequence_ids, "offset": offsets}
    )
