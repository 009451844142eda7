"""Tests for corpus storage: a corpus with too few files is repartitioned, others are read in place."""

import pytest

from pacekeeper.cluster.joins import estimated_bytes
from pacekeeper.llm import storage
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import assert_same_rows, max_partition_share


@pytest.fixture
def cores(spark, monkeypatch):
    monkeypatch.setattr(storage, "MIN_TASK_BYTES", 1000)
    if (num_cores := spark.sparkContext.defaultParallelism) < 4:
        pytest.skip("with so few cores, one file is enough")
    return num_cores


def corpus(spark, files):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "again")] * 2,
        *((n, prose(30, n)) for n in range(400)),
    ]
    return storage.stored(with_clashing_columns(documents(spark, rows, files)))


def test_single_row_group_is_repartitioned_across_cores(spark, cores):
    corpus_df = corpus(spark, files=1)
    repartitioned_df = storage.ensure_parallelism(corpus_df)
    assert_same_rows(repartitioned_df, corpus_df)
    assert (
        max_partition_share(corpus_df) == 1
        and max_partition_share(repartitioned_df) < 0.3
    )


def test_corpus_with_many_files_is_not_repartitioned(spark, cores):
    corpus_df = corpus(spark, files=cores)
    assert storage.ensure_parallelism(corpus_df) is corpus_df


@pytest.mark.parametrize(
    "setting, size", [("ROW_GROUP_BYTES", 1000), ("MIN_TASK_BYTES", 1 << 20)]
)
def test_multi_row_group_or_small_file_is_not_repartitioned(
    spark, cores, monkeypatch, setting, size
):
    monkeypatch.setattr(storage, setting, size)
    corpus_df = corpus(spark, files=1)
    assert storage.ensure_parallelism(corpus_df) is corpus_df


def test_dense_option_reduces_size_without_affecting_later_writes(spark):
    docs_df = documents(spark, [(doc_id, prose(2000, doc_id)) for doc_id in range(200)])
    before_df, dense_df, after_df = (
        storage.stored(docs_df, dense=is_dense) for is_dense in (False, True, False)
    )
    assert_same_rows(dense_df, docs_df)
    assert estimated_bytes(dense_df) < 0.85 * estimated_bytes(before_df)
    assert estimated_bytes(dense_df) < 0.85 * estimated_bytes(after_df)
