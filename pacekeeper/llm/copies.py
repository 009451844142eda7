"""Apply a document selection, computed on narrow rows without text, to the full documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(*columns: str) -> Column:
    """Return a null-aware hash of the given text columns to distinguish rows that share an id."""
    return F.xxhash64(*columns, *(F.isnull(name) for name in columns)).alias("row_key")


def replicate_documents(
    documents: DataFrame, selection: DataFrame, row_key_expr: Column
) -> DataFrame:
    """Repeat each document, with all its columns, according to ``copies`` in ``selection``.

    ``selection`` is joined on ``doc_id`` and ``row_key``, which ``row_key_expr`` computes for the
    documents. Documents with the same join key are deduplicated before being replicated.
    """
    copy_counts = (
        selection.filter(F.col("copies") > 0)
        .groupBy(F.struct("doc_id", "row_key").alias("key"))
        .agg(F.sum("copies").alias("copies"))
    )
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), row_key_expr)
    return (
        documents.select(join_key.alias("key"), F.struct("*").alias("row"))
        .dropDuplicates(["key"])
        .join(copy_counts, "key")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )
