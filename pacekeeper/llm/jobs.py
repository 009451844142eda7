"""Jobs that run each operator on a full input table, replacing large outputs with digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.llm import bpe, quality
from pacekeeper.llm.embeddings import find_near_duplicate_vectors
from pacekeeper.llm.identifiers import BASE_PII_TYPES
from pacekeeper.llm.mixing import assign_round_robin_weights, plan_mix
from pacekeeper.llm.ordering import compute_group_digests
from pacekeeper.llm.packing import pack_chunks
from pacekeeper.llm.passages import remove_passages
from pacekeeper.llm.personal_data import find_pii_spans
from pacekeeper.llm.pieces import tokenize_and_chunk
from pacekeeper.llm.prefix_trie import PrefixTrie
from pacekeeper.llm.repeats import find_duplicate_spans
from pacekeeper.llm.resampling import importance_resample
from pacekeeper.llm.simhash import find_near_duplicates
from pacekeeper.llm.storage import ensure_parallelism
from pacekeeper.llm.word_cache import TOKEN

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0
NUM_FOLDS = 5
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table with enough parallelism for compute-heavy processing."""
    return ensure_parallelism(read_table(spark, folder, "documents"))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids held out from training to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def compute_simhash_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    clusters = find_near_duplicates(read_documents(spark, folder))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def fuzzy_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near duplicates of earlier passages, and its text without them."""
    return remove_passages(read_table(spark, folder, "documents"))


def detect_pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the base PII types."""

    def filter_spans(*type_names: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*type_names))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    base_type_names = [pii_type.name for pii_type in BASE_PII_TYPES]
    documents = read_table(spark, folder, "documents")
    return documents.select("doc_id", find_pii_spans("text").alias("spans")).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in base_type_names
        ),
        F.sha2(format_spans(filter_spans(*base_type_names)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def compute_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a quality classifier trained without the held-out labels."""
    documents = read_documents(spark, folder)
    train_labels = read_table(spark, folder, "labels").filter(~is_held_out())
    score = quality.quality_score(quality.fit_quality(documents, train_labels), "text")
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.MIN_SCORE).cast("int")
    )


def run_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    round_trip = bpe.round_trip(
        bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir)), "text"
    )
    encoded = read_documents(spark, folder).select("doc_id", round_trip.alias("coded"))
    return encoded.select(
        "doc_id",
        (F.octet_length("coded.ids") / TOKEN.itemsize).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def compute_embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count, its cluster id and whether it is kept."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def pack_document_chunks(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into training sequences; return each chunk's position and checksum."""
    documents = read_documents(spark, folder)
    chunks = tokenize_and_chunk(
        documents, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir), EOS_TOKEN_ID
    )
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def exact_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes that exactly duplicate an earlier one, and hash the remainder."""
    return find_duplicate_spans(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each trie node with its counts and a digest of the conversations that end at it."""
    node_keys = ["conv_id", "depth"]
    digest = F.coalesce("sha256", F.sha2(F.lit(""), 256))
    return (
        trie.nodes.join(
            compute_group_digests(trie.ends, node_keys, "member_id"), node_keys, "left"
        )
        .withColumn("ends_sha256", digest)
        .drop("turn_key", "sha256")
    )


def compute_importance_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance relative to the benchmark, and its rank if sampled."""
    documents = read_documents(spark, folder)
    target = read_table(spark, folder, "benchmark")
    return importance_resample(documents, target).drop("row_key")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of sources."""
    documents = read_table(spark, folder, "documents")
    return plan_mix(
        documents, assign_round_robin_weights(documents, SOURCE_WEIGHTS), MIX_SCALE
    ).drop("row_key")
