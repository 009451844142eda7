"""Score document quality with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Its weights (about 20 kB) are then
shipped to the executors, which score every document in full without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.llm.arrays import flatten_binary
from pacekeeper.llm.byte_network import Network, train_network
from pacekeeper.llm.storage import stored
from pacekeeper.llm.texts import Batches, apply_text_udf, to_utf8_bytes

MIN_SCORE = 0.3

SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 32 << 20
TRAINING_STEPS = 500


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> Network:
    """Train a classifier to predict the binary ``quality`` label from a document's ``text``.

    ``labels`` is joined on ``doc_id``. The training sample is selected by a hash of the id and
    contains at most ``sample_rows`` untruncated texts, totalling at most ``sample_bytes``. It does
    not depend on row order or partitioning.

    Null ids and labels are ignored, documents are deduplicated, and conflicting labels are
    averaged. Null text is treated as empty. With no labelled documents, every text scores 0.5.
    """
    key_cols = ["doc_id", "text_key"]
    sample_hash = F.xxhash64("doc_id", F.lit(seed))
    mean_labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
    matched_labels = mean_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    texts = stored(
        documents.select("doc_id", to_utf8_bytes("text").alias("text"))
        .join(
            F.broadcast(matched_labels.orderBy(sample_hash).limit(sample_rows)),
            "doc_id",
        )
        .withColumns({"text_key": F.xxhash64("text"), "size": F.octet_length("text")})
        .filter(F.col("size") <= sample_bytes)
        .dropDuplicates(key_cols)
    )
    sizes = (
        texts.select(*key_cols, "size")
        .orderBy(sample_hash, *key_cols)
        .limit(sample_rows)
        .toArrow()
    )
    within_budget = sizes.filter(np.cumsum(sizes["size"].to_numpy()) <= sample_bytes)
    sample_keys = F.broadcast(documents.sparkSession.createDataFrame(within_budget))
    sample = texts.join(sample_keys, key_cols, "left_semi").toArrow()
    sample = sample.sort_by([(name, "ascending") for name in key_cols])
    return train_network(
        *flatten_binary(sample["text"]), sample["label"].to_numpy(), steps, seed
    )


def quality_score(network: Network, text: Column | str) -> Column:
    """Return the probability that the full text is high quality. Null text is scored as empty."""

    def compute(batches: Batches) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(network.probabilities(*flatten_binary(batch["text"])))

    return apply_text_udf(compute, "double", to_utf8_bytes(text))


def drop_low_quality(
    documents: DataFrame, network: Network, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``min_score``, preserving columns and duplicates."""
    return documents.filter(quality_score(network, "text") >= min_score)
