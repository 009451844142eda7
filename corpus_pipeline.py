"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
but the last preserve the document schema and keep ``n_chars``, if present, in sync with the text.

Every stage processes full texts of any length and returns empty output for empty input. Extra
columns pass through regardless of name until packing drops them. Ties are broken by the smaller id.
The second stage removes duplicate rows; the other stages treat each copy identically. Rows with a
null id are filtered, redacted and packed, but are excluded from deduplication.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.llm import (
    jobs,
    packing,
    personal_data,
    pieces,
    quality,
    repeats,
    simhash,
)
from pacekeeper.llm.storage import stored
from pacekeeper.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty.

    Trains on the labelled, non-holdout documents in ``sf_dir``. If there are none, keeps all rows.
    """
    labels = jobs.read_table(spark, sf_dir, "labels").filter(~jobs.is_held_out())
    model = quality.fit_quality(jobs.read_table(spark, sf_dir, "documents"), labels)
    return quality.drop_low_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, by smallest id. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans that appear in an earlier document, and drop documents that become empty."""
    return _update_char_counts(repeats.remove_duplicate_spans(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. All rows are kept, and null text stays null."""
    return _update_char_counts(personal_data.redact_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with token ids and packed positions. Null text counts as empty."""
    tokenizer_path = jobs.resolve_tokenizer_path(jobs.TOKENIZER_FILE)
    chunks = pieces.tokenize_and_chunk(docs, tokenizer_path, jobs.EOS_TOKEN_ID)
    packed = packing.pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeats),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing between stages."""
    docs = jobs.read_documents(spark, sf_dir)
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    for stage in cleaning_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="the folder of documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    options = parser.parse_args()
    packed = run(build_session("corpus pipeline"), options.input)
    packing.assemble_sequences(packed).write.parquet(options.output)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    char_count = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(char_count, "n_chars"))


if __name__ == "__main__":
    main()
