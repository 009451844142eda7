"""Test that operators that shuffle return the same rows when shuffle output is lost mid-job."""

import random
from threading import Timer

import pytest

from pacekeeper.llm import jobs, storage
from pacekeeper.llm.prefix_trie import build_trie
from tests.support import collect_tuples


def conversation_trie(spark, folder):
    return jobs.build_trie_report(
        build_trie(jobs.read_table(spark, folder, "conversations"))
    )


@pytest.mark.parametrize(
    "job",
    [jobs.fuzzy_passages, jobs.exact_repeats, conversation_trie, jobs.source_mix],
)
def test_results_are_unchanged_by_worker_loss_during_each_write(
    spark, sample, monkeypatch, job
):
    spark_context = spark._jsc.sc()
    rng = random.Random(0)
    original_write = storage.materialized
    host = spark_context.env().blockManager().blockManagerId().host()

    def write_with_worker_loss(df, folder):
        failure_timer = Timer(
            rng.uniform(0.1, 0.5),
            spark_context.dagScheduler().workerRemoved,
            ["", host, ""],
        )
        failure_timer.start()
        try:
            return original_write(df, folder)
        finally:
            failure_timer.cancel()

    expected = sorted(collect_tuples(job(spark, sample)), key=repr)
    monkeypatch.setattr(storage, "materialized", write_with_worker_loss)
    assert (
        sorted(collect_tuples(storage.stored(job(spark, sample))), key=repr) == expected
    )
