"""Detect rows added to a table since a job last read it, without shuffling unchanged data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import replicate_rows

# Number of hash buckets used to compare tables that have no load timestamp column.
NUM_HASH_BUCKETS = 256


def compute_fingerprints(rows: DataFrame, group_key: Column) -> dict:
    """Return an order-independent content fingerprint per ``group_key`` value, such as a month."""
    row_hash = F.xxhash64(*rows.columns, *(F.isnull(name) for name in rows.columns))
    checksums = rows.groupBy(group_key).agg(
        F.count("*"), F.sum(row_hash.cast("decimal(28, 0)"))
    )
    return {
        key: f"{count}-{int(hash_sum) % 2**64:016x}"
        for key, count, hash_sum in checksums.collect()
    }


def fingerprint(rows: DataFrame) -> str:
    """Return a deterministic, order-independent content fingerprint of ``rows``."""
    return compute_fingerprints(rows, F.lit(True)).get(True, "empty")


def find_new_rows(rows: DataFrame, existing_rows: DataFrame) -> DataFrame | None:
    """Return rows not in ``existing_rows``, including extra duplicates, or None if there are none.

    Both tables are scanned, but only the load dates (or hash buckets) whose fingerprints differ
    are compared row by row.
    """
    has_loaded_ts = "loaded_ts" in rows.columns
    bucket = (
        F.to_date("loaded_ts")
        if has_loaded_ts
        else F.pmod(F.xxhash64(*rows.columns), F.lit(NUM_HASH_BUCKETS))
    )
    existing_rows = existing_rows.select(*rows.columns)
    changed_buckets = dict(
        compute_fingerprints(rows, bucket).items()
        - compute_fingerprints(existing_rows, bucket).items()
    )
    if not changed_buckets:
        return None
    new_rows = except_all_salted(
        *(df.filter(bucket.isin(*changed_buckets)) for df in (rows, existing_rows))
    )
    return None if new_rows.isEmpty() else new_rows


def except_all_salted(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return ``rows.exceptAll(other)``, spreading heavily duplicated rows across many tasks."""
    signed_rows = rows.withColumn("copies", F.lit(1)).unionByName(
        other.withColumn("copies", F.lit(-1))
    )
    net_counts = signed_rows.groupBy(*rows.columns).agg(F.sum("copies").alias("copies"))
    return replicate_rows(net_counts, "copies").drop("copies")
