"""Skew-resistant joins for data dominated by a hot key, such as a national campaign.

Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a shuffle
and the next operator doesn't reuse the partitioning. Joins between aggregates meet neither
condition, so this module salts the skewed keys explicitly.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.folders import HadoopDirectory
from pacekeeper.cluster.resources import get_shuffle_partitions
from pacekeeper.cluster.scratch import materialized

# Keys that produce more rows than this are salted, with at most a few salts per shuffle partition.
ROWS_PER_SLICE = 20_000
MAX_SLICES_PER_TASK = 4

# Skewed keys can't be detected in advance on a stream, so every key gets this many salts.
STREAM_SLICES = 32

# Maximum dimension rows per key for a direct join; above this, a sorted window scan is cheaper.
LOOKUP_ROWS_PER_KEY = 32

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 1 << 20

# Top-k sketch size. The sketch captures every key with more than 5 / SKETCH_KEYS of the rows.
SKETCH_KEYS = 10_000


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Spread rows across all shuffle partitions before an operation that multiplies them.

    Spark sizes tasks by their input, so a few tasks would otherwise produce all of the output.
    Identical rows from different input partitions are not colocated.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    bucket = (F.xxhash64(*rows.columns) % num_partitions).cast(
        "int"
    ) + F.spark_partition_id()
    return (
        rows.withColumn("_lot", bucket)
        .repartitionById(num_partitions, "_lot")
        .drop("_lot")
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. For a file-backed table, this is the size on disk."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """True if Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    no_larger_than: DataFrame | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed fact table to a dimension with few rows per key, like ``DataFrame.join``.

    The dimension is broadcast if it fits the broadcast threshold; ``no_larger_than``, if given, is
    checked instead as an upper bound on its size. Otherwise the facts of each skewed key are
    salted, and only those keys' dimension rows are replicated per salt. Salting hashes every fact
    column, so select the columns you need first. Detecting skewed keys takes an extra scan of the
    facts, unless ``key_counts`` provides an approximate ``count`` per key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup keeps or drops facts and cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension if no_larger_than is None else no_larger_than):
        return facts.join(F.broadcast(dimension), keys, how)
    if facts.isStreaming:
        sides = [
            side.withColumn("_slice", F.lit(STREAM_SLICES))
            for side in (facts, dimension)
        ]
    else:
        counts = facts.groupBy(*keys).count() if key_counts is None else key_counts
        sizes = counts.select(*keys, F.col("count").alias("_work"))
        skewed_keys = _find_skewed_keys(
            sizes, keys, {"_slice": _required_salt_count(sizes)}
        )
        sides = [
            _with_salt_counts(side, skewed_keys, keys) for side in (facts, dimension)
        ]
    salted = _assign_salt(sides[0], "_slice")
    replicated = _explode_salts(sides[1], "_slice")
    if how == "inner":
        # Force a sort-merge join: size estimates ignore explode, so Spark may broadcast the facts.
        replicated = replicated.hint("merge")
    return salted.join(replicated, [*keys, "_slice"], how).drop("_slice")


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner or left join whose output is much larger than its inputs.

    If ``right`` fits the broadcast threshold, it is broadcast to an evenly repartitioned ``left``.
    Otherwise each skewed key is salted on a 2D grid: left records are assigned to grid rows and
    right records to grid columns, with the aspect ratio that minimizes replication. ``key_counts``
    avoids a second scan of ``left``, as in ``join_dimension``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a fan-out pairs rows and cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(right):
        return repartition_evenly(left).join(F.broadcast(right), keys, how)
    right = right.dropna(subset=keys)
    counts = left.withColumn("count", F.lit(1)) if key_counts is None else key_counts
    n_left = F.sum("_count").cast("double")
    n_right = F.count_if(F.col("_count").isNull())
    if how == "left":
        n_right = F.greatest(n_right, F.lit(1))
    sizes = (
        counts.select(*keys, F.col("count").alias("_count"))
        .union(right.select(*keys, F.lit(None)))
        .groupBy(*keys)
        .agg(
            (n_left * n_right).alias("_work"),
            F.try_divide(n_left, n_right).alias("_aspect"),
        )
    )
    grid_cells = _required_salt_count(sizes)
    grid_rows = F.least(F.ceil(F.sqrt(grid_cells * F.col("_aspect"))), grid_cells)
    grid = {"_line": grid_rows, "_column": F.ceil(grid_cells / grid_rows)}
    skewed_keys = _find_skewed_keys(sizes, keys, grid)
    left, right = (_with_salt_counts(side, skewed_keys, keys) for side in (left, right))
    # A key spans several grid columns only if it has right rows, so a miss in one is not unmatched.
    left = _explode_salts(
        _assign_salt(left.withColumn("_sees_all", F.col("_column") == 1), "_line"),
        "_column",
    )
    right = _explode_salts(_assign_salt(right, "_column"), "_line").withColumn(
        "_is_match", F.lit(True)
    )
    join_keys = [*keys, *grid]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    joined = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys, how
    )
    return joined.filter("_is_match or _sees_all").drop(*grid, "_is_match", "_sees_all")


def bloom_prefilter(
    rows: DataFrame, keys: DataFrame, keep_matches: bool = True
) -> DataFrame:
    """Return the rows that may match ``keys`` on its columns, without shuffling ``rows``.

    The Bloom filter allows false positives but no false negatives, so an exact check must follow.
    If ``keep_matches`` is False, returns the complement. Key types must match on both sides.
    """
    key_hash = F.xxhash64(*keys.columns)
    one = F.lit(1).cast("long")
    word_index = F.pmod(key_hash, F.lit(SIEVE_WORDS))
    offsets = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (F.call_function("shiftleft", one, offset) for offset in offsets)
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    return probed.filter(might_match if keep_matches else ~might_match).drop(
        "_word", "_bits"
    )


def split_by_key_frequency(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into keys with at most ``LOOKUP_ROWS_PER_KEY`` rows and the rest (or None)."""
    hot_keys = rows.groupBy(key).count().filter(F.col("count") > LOOKUP_ROWS_PER_KEY)
    if hot_keys.isEmpty():
        return rows, None
    hot_keys = materialized(hot_keys)
    cold, hot = (
        join_dimension(rows, hot_keys, key, how) for how in ("left_anti", "left_semi")
    )
    return materialized(cold), materialized(hot)


def max_rows_per_key(key: str) -> Column:
    """Return an upper bound on the row count of any key, as an aggregate for ``observe``."""
    top_item = F.get(
        F.call_function("approx_top_k", F.col(key), F.lit(1), F.lit(SKETCH_KEYS)), 0
    )
    return F.greatest(top_item["count"], F.ceil(F.count("*") * 5 / SKETCH_KEYS))


def split_skewed_keys(
    rows: DataFrame,
    key: str,
    temp_dir: HadoopDirectory | None = None,
    most: int | None = None,
) -> list[DataFrame]:
    """Return the rows of keys that fit in one task, followed by the rows of skewed keys, if any.

    The skewed keys are materialized, in ``temp_dir`` if given. Detecting them takes an extra scan,
    unless ``most``, a known upper bound on rows per key, is within ``ROWS_PER_SLICE``.
    """
    if most is not None and most <= ROWS_PER_SLICE:
        return [rows]
    counts = rows.groupBy(key).count()
    skewed_keys = materialized(counts.filter(F.col("count") > ROWS_PER_SLICE), temp_dir)
    if skewed_keys.isEmpty():
        return [rows]
    return [
        join_dimension(rows, skewed_keys, key, how, key_counts=skewed_keys)
        for how in ("left_anti", "left_semi")
    ]


def add_column_suffix(
    rows: DataFrame, suffix: str, keep: str | None = None
) -> DataFrame:
    """Rename every column except ``keep`` to ``<name>_<suffix>``, for one side of a self-join."""
    return rows.toDF(
        *(name if name == keep else f"{name}_{suffix}" for name in rows.columns)
    )


def replicate_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, spreading large counts across multiple tasks.

    In the output, ``count_col`` holds the zero-based index of each copy.
    """
    last_index = F.col(count_col) - 1
    batches = rows.filter(last_index >= 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last_index, F.lit(ROWS_PER_SLICE)))
    )
    indices = F.sequence(
        "_first", F.least(F.col("_first") + (ROWS_PER_SLICE - 1), last_index)
    )
    return (
        repartition_evenly(batches)
        .withColumn(count_col, F.explode(indices))
        .drop("_first")
    )


def _required_salt_count(sizes: DataFrame) -> Column:
    max_salts = get_shuffle_partitions(sizes.sparkSession) * MAX_SLICES_PER_TASK
    return F.least(F.ceil(F.col("_work") / ROWS_PER_SLICE), F.lit(max_salts))


def _find_skewed_keys(
    sizes: DataFrame, keys: list[str], counts: Mapping[str, Column]
) -> DataFrame:
    """Return the keys with the largest ``_work``, along with their salt ``counts``.

    The result is limited to one key per shuffle partition, which bounds the broadcast size. Any
    remaining key has less than one partition's even share of the work and is joined unsalted.
    """
    skewed = sizes.filter(F.col("_work") > ROWS_PER_SLICE)
    top_keys = skewed.orderBy(F.desc("_work"), *keys).limit(
        get_shuffle_partitions(sizes.sparkSession)
    )
    return top_keys.select(
        *(F.col(key).alias(f"_heavy_{key}") for key in keys),
        *(count.cast("int").alias(name) for name, count in counts.items()),
    )


def _with_salt_counts(
    rows: DataFrame, skewed_keys: DataFrame, keys: list[str]
) -> DataFrame:
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(f"_heavy_{key}")) for key in keys)
    )
    counts = (
        F.coalesce(name, F.lit(1)).alias(name)
        for name in skewed_keys.columns[len(keys) :]
    )
    return rows.join(F.broadcast(skewed_keys), condition, "left").select(
        *rows.columns, *counts
    )


def _assign_salt(rows: DataFrame, salt_col: str) -> DataFrame:
    """Replace the salt count in ``salt_col`` with a salt hashed from the row and its partition id.

    The partition id spreads out identical rows, and both inputs are stable across task retries.
    """
    row_hash = F.hash(F.spark_partition_id(), *rows.columns)
    return rows.withColumn(salt_col, F.pmod(row_hash, F.col(salt_col)))


def _explode_salts(rows: DataFrame, salt_col: str) -> DataFrame:
    """Explode the salt count in ``salt_col`` into one row per salt value."""
    return rows.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), F.col(salt_col) - 1))
    )
