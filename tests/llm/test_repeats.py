"""Tests for exact substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from pacekeeper.llm import jobs, repeats, shards, stretches
from pacekeeper.llm.storage import stored
from pacekeeper.llm.suffix_sort import HASH_BASES, sort_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    collect_dicts,
    with_clashing_columns,
)
from tests.support import metered, collect_sorted_tuples, collect_tuples


def reference_repeats(rows, window_size=50):
    """Yield the expected ID, byte length, removed spans and remaining bytes for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - window_size + 1):
            min_id_by_window.setdefault(text[start : start + window_size], doc_id)
    for doc_id, text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if (
                doc_id is not None
                and min_id_by_window[text[start : start + window_size]] < doc_id
            ):
                removed_mask[start : start + window_size] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = [{"start": start, "end": end} for start, end in boundaries.tolist()]
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def assert_matches_reference(spark, rows, min_bytes=50, **options):
    docs_df = with_clashing_columns(documents(spark, rows))
    actual = collect_tuples(repeats.find_duplicate_spans(docs_df, min_bytes, **options))
    assert sorted(actual, key=repr) == sorted(
        reference_repeats(rows, min_bytes), key=repr
    )


def generate_overlapping_texts(count, seed):
    """Generate texts with random IDs from new words, periodic runs and substrings of earlier texts."""
    rng = random.Random(seed)
    texts = [prose(60, seed)]
    for i in range(count - 1):
        parts = [prose(rng.randint(0, 12), 1000 * seed + i)]
        for source in rng.choices(texts, k=3):
            start = rng.randrange(len(source) + 1)
            parts.append(source[start : start + rng.choice([20, 44, 49, 50, 51, 120])])
        parts.append(
            rng.choice(["a", "ab", "né ", "\0", "0123456789" * 3]) * rng.randint(0, 70)
        )
        texts.append("".join(rng.sample(parts, len(parts))))
    return list(zip(rng.sample(range(-count, count), count), texts, strict=True))


def test_sample_deduplication_matches_reference(spark, sample, sample_documents):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_repeats(sample_documents)
    ]
    assert collect_sorted_tuples(jobs.exact_repeats(spark, sample)) == sorted(expected)


@pytest.mark.parametrize("min_bytes, passes", [(20, 1), (50, 2), (111, 3)])
def test_finds_shared_substrings_and_periodic_runs(spark, min_bytes, passes):
    assert_matches_reference(
        spark, generate_overlapping_texts(300, min_bytes), min_bytes, passes=passes
    )


def test_many_shards_share_tasks_and_a_single_shuffle(spark, monkeypatch):
    monkeypatch.setattr(shards, "MAX_WIDENING", 1)
    with metered(spark) as metrics:
        assert_matches_reference(
            spark, generate_overlapping_texts(300, seed=7), passes=1, shard_segments=30
        )
    assert (
        "".join(metrics.plans).lower().count("arguments: shufflepartitionidpassthrough")
        == 1
    )


def test_segments_of_boilerplate_line_do_not_skew_shards():
    line = (
        "this very line of over fifty bytes stands in every one of the documents here"
    )
    texts = [
        f"{prose(12, doc_id)}\n{line}\n{prose(12, -doc_id - 1)}".encode()
        for doc_id in range(20_000)
    ]
    ids = np.arange(len(texts))
    table = pa.table({"doc_id": ids, "text_key": ids.astype(np.int32), "text": texts})
    sampled = pa.Table.from_batches(repeats._sample_keys(50, 1, table.to_batches(1000)))
    keys, counts = np.unique(
        sampled["key"].to_numpy().view(np.uint64), return_counts=True
    )
    plan = repeats._ShardingPlan(
        50, 1, 211, 0, crowded=keys[counts > len(sampled) / 211 / 2]
    )
    segments = pa.concat_tables(
        repeats._emit_pass_segments(plan, 0, table.to_batches(1000))
    )
    shard_sizes = np.bincount(segments["shard"])
    assert shard_sizes.max() < 2 * np.median(shard_sizes)


def test_boilerplate_phrase_is_detected_as_hot_key_and_results_stay_exact(
    spark, monkeypatch
):
    plans, make_plan = [], repeats._plan
    monkeypatch.setattr(
        repeats, "_plan", lambda *args: plans.append(make_plan(*args)) or plans[-1]
    )
    phrase = "the same forty-five bytes stand in every text"
    rows = [
        (doc_id, prose(2, doc_id) + phrase + prose(2, -doc_id))
        for doc_id in range(4000)
    ]
    assert_matches_reference(spark, rows, shard_segments=500)
    assert len(plans[0].crowded) > 0


def test_handles_edge_case_duplicate_and_very_long_rows(spark):
    long_text = prose(120_000, 1)
    short_text = prose(30, 2)
    rows = [
        (doc_id, text and text * 3) for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows += [
        (30, long_text),
        (31, long_text[5000:] + short_text),
        (32, "z" * 700_000),
        (33, "z" * 300_000 + "!"),
    ]
    rows += [
        (29, short_text),
        (29, short_text),
        (29, short_text * 2),
        (40, short_text),
        (40, prose(30, 3)),
    ]
    assert_matches_reference(
        spark,
        [
            *rows,
            (None, short_text),
            (None, None),
            (2**62, short_text),
            (-(2**62), "x" * 50),
        ],
    )


def test_unique_text_is_not_shuffled_as_segments(spark):
    rows = [
        (doc_id, prose(400, doc_id) + prose(20, doc_id % 100 + 1000))
        for doc_id in range(1000)
    ]
    docs_df = stored(documents(spark, rows))
    with metered(spark) as metrics:
        actual = collect_tuples(
            repeats.find_duplicate_spans(docs_df).select("doc_id", "removed")
        )
    assert sorted(doc_id for doc_id, removed in actual if removed) == list(
        range(100, 1000)
    )
    assert metrics.shuffled_bytes < 2 * sum(len(text.encode()) for _, text in rows)


@pytest.mark.parametrize("min_bytes", [20, 50, 111])
def test_prefilter_misses_no_duplicates_and_adds_two_shuffles(
    spark, monkeypatch, min_bytes
):
    monkeypatch.setattr(repeats, "MIN_TASK_BYTES", 0)
    monkeypatch.setattr(shards, "MAX_WIDENING", 1)
    rows = generate_overlapping_texts(300, min_bytes)
    short_text = prose(30, 2)
    rows += [
        (doc_id, text and text * 3) for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows += [
        (None, short_text),
        (None, None),
        (400, short_text),
        (400, short_text),
        (401, short_text * 2),
    ]
    with metered(spark) as metrics:
        assert_matches_reference(spark, rows, min_bytes, passes=1, shard_segments=100)
    assert (
        "".join(metrics.plans).lower().count("arguments: shufflepartitionidpassthrough")
        == 2 + 1
    )


@pytest.mark.parametrize(
    "texts", [[], [None, "", *["short"] * 90], [prose(40, 1), prose(40, 2)]]
)
def test_handles_prefilter_with_no_candidates(spark, monkeypatch, texts):
    monkeypatch.setattr(repeats, "MIN_TASK_BYTES", 0)
    assert_matches_reference(spark, list(enumerate(texts)), passes=1)


def test_minimizer_keys_of_boilerplate_line_do_not_skew_shards():
    line = (
        "this very line of over fifty bytes stands in every one of the documents here"
    )
    texts = [f"{prose(12, seed)}\n{line}".encode() for seed in range(20_000)]
    table = pa.table(
        {"home": np.arange(len(texts), dtype=np.int32) % 211, "text": texts}
    )
    minimizer_keys = pa.concat_tables(
        stretches._emit_minimizer_keys(50, 32, 211, table.to_batches(1000))
    )
    shard_sizes = np.bincount(minimizer_keys["shard"])
    assert shard_sizes.max() < 2 * np.median(shard_sizes)


def test_span_removal_preserves_columns_and_utf8_boundaries(spark):
    shared = "0123456789" * 6
    rows = [
        (1, f"ä{shared}é"),
        (2, f"<Ĥ{shared}è>"),
        (3, f" {shared}\n"),
        (4, None),
        (5, ""),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    cleaned = repeats.remove_duplicate_spans(docs_df).toArrow()
    assert cleaned.column_names == docs_df.columns
    assert collect_sorted_tuples(cleaned.select(["doc_id", "text"])) == [
        rows[0],
        (2, "<>"),
        *rows[3:],
    ]
    assert {row["spans"] for row in collect_dicts(cleaned)} == {"spans"}


def test_accepts_empty_input_and_rejects_invalid_min_bytes(spark):
    assert collect_tuples(repeats.remove_duplicate_spans(documents(spark, []))) == []
    with pytest.raises(ValueError, match="min_bytes"):
        repeats.find_duplicate_spans(documents(spark, []), min_bytes=5)


@pytest.mark.parametrize(
    "bases", [HASH_BASES, (1, *HASH_BASES)], ids=["sound", "colliding first"]
)
def test_suffixes_are_sorted_lexicographically(bases):
    data = np.random.default_rng(0).choice(
        np.array([0, 200], np.uint8), 3000, p=[0.9, 0.1]
    )
    starts, depth = np.arange(2970), 24
    keys = [(start % 3, data[start : start + depth].tobytes()) for start in starts]
    order, run_offsets = sort_suffixes(data, starts, starts % 3, depth, bases)
    assert [keys[suffix] for suffix in order] == sorted(keys)
    assert np.diff(run_offsets).tolist() == [
        len(list(run)) for _, run in groupby(sorted(keys))
    ]
    with pytest.raises(ArithmeticError):
        sort_suffixes(data, starts, starts % 3, depth, bases=[1])
