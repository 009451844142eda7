"""Test each pipeline stage on the previous stage's output. The injected texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pacekeeper.llm import jobs
from pacekeeper.llm.storage import stored
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    collect_dicts,
    with_clashing_columns,
)
from tests.support import collect_tuples

JUNK, COPY, QUOTE, PRIVATE, CLEAN, LONG, REPEATED = range(101, 108)


@pytest.fixture(scope="module")
def good_texts(spark, sample):
    """Return sample texts labelled as high quality, with word order reversed so they are unseen."""
    labelled_df = jobs.read_table(spark, sample, "documents").join(
        jobs.read_table(spark, sample, "labels").filter("quality = 1"), "doc_id"
    )
    plain_english_df = labelled_df.filter(
        "lang = 'en' and not text rlike '[0-9@]'"
    ).orderBy("doc_id")
    lines = dict.fromkeys(
        line
        for row in collect_dicts(plain_english_df)
        for line in row["text"].split("\n")
    )
    return [" ".join(line.split()[::-1]) for line in lines if len(line) > 400]


@pytest.fixture(scope="module")
def outputs(spark, sample, good_texts):
    """Return the input DataFrame of test documents, followed by the output of each stage."""
    first, second, third, fourth, fifth, *rest = good_texts
    texts_by_id = {
        100: first,
        JUNK: " ".join(word + "*#%&$"[len(word) % 5] * 3 for word in fourth.split()),
        COPY: first.replace(" ", "  ", 1),
        QUOTE: f"{second}\n{first[:200]}",
        PRIVATE: f"{third} made.up@example.org",
        CLEAN: fourth,
        LONG: "\n".join(rest[20:]),
        REPEATED: fifth,
    }
    rows = [
        *texts_by_id.items(),
        (REPEATED, fifth),
        (None, fifth),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    dfs = [
        with_clashing_columns(documents(spark, rows)).withColumn(
            "n_chars", F.length("text")
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(stored(stage(spark, dfs[-1], sample)))
    return dfs


def test_each_stage_applies_only_its_own_changes(outputs, good_texts):
    original, filtered, deduplicated, trimmed, redacted = (
        {
            key: row["text"]
            for key, row in collect_by_id(df).items()
            if key is None or key >= 100
        }
        for df in outputs[:-1]
    )
    assert filtered == {key: text for key, text in original.items() if key != JUNK}
    assert deduplicated == {key: text for key, text in filtered.items() if key != COPY}
    assert outputs[2].filter(F.col("doc_id") == REPEATED).count() == 1
    assert trimmed | {LONG: ""} == deduplicated | {
        QUOTE: f"{good_texts[1]}\n",
        LONG: "",
    }
    assert len(trimmed[LONG]) > 0.95 * len(original[LONG]) > 100_000
    assert redacted == trimmed | {PRIVATE: f"{good_texts[2]} [EMAIL]"}


def test_cleaning_stages_preserve_schema_and_update_n_chars(outputs):
    for df in outputs[1:-1]:
        assert df.dtypes == outputs[0].dtypes
        assert df.filter("not n_chars <=> length(text) or row <> 'row'").isEmpty()


def test_packed_sequences_decode_to_cleaned_documents(outputs):
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(jobs.TOKENIZER_FILE))
    ids_by_doc = {}
    for row in sorted(collect_dicts(outputs[-1]), key=lambda row: row["piece"]):
        ids_by_doc.setdefault(row["doc_id"], []).extend(
            np.frombuffer(row["ids"], "<u4").tolist()
        )
    texts = {key: row["text"] or "" for key, row in collect_by_id(outputs[-2]).items()}
    assert {
        key: tokenizer.decode(token_ids[:-1]) for key, token_ids in ids_by_doc.items()
    } == texts


def test_pipeline_handles_empty_input_tables(spark, sample, tmp_path):
    for name in ("documents", "labels"):
        jobs.read_table(spark, sample, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
