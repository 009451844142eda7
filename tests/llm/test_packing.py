"""Test chunking against direct tokenizer output, and packing against its invariants and bounds."""

import json
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from pacekeeper.llm import jobs, packing
from pacekeeper.llm.grouping_search import Island
from pacekeeper.llm.packing import SearchConfig, pack_chunks
from pacekeeper.llm.pieces import tokenize_and_chunk
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    collect_dicts,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_tuples,
    collect_tuples,
)

LENGTHS_SCHEMA = "key int, length bigint"


@pytest.fixture(scope="module")
def tokenizer_file():
    return jobs.resolve_tokenizer_path(jobs.TOKENIZER_FILE)


def reference_chunks(tokenizer_file, rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def generate_triplet_sizes(num_bins, seed):
    """Generate sizes that exactly fill ``num_bins`` bins of 1000, a hard case for best-fit decreasing."""
    rng = np.random.default_rng(seed)
    large = rng.integers(380, 490, num_bins)
    middle = rng.integers(250, (1000 - large) // 2)
    return np.sort(np.concatenate([large, middle, 1000 - large - middle]))[::-1]


def test_sample_packing_is_near_optimal(
    spark, sample, sample_documents, tokenizer_file
):
    result = jobs.pack_document_chunks(spark, sample).toArrow()
    chunks = sorted(reference_chunks(tokenizer_file, sample_documents, 2048))
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    assert (
        collect_sorted_tuples(result.drop_columns(["sequence_id", "offset"]))
        == expected
    )
    assert (
        count_sequences(collect_dicts(result), 2048)
        < sum(chunk[3] for chunk in chunks) / 2048 + 2
    )


@pytest.mark.parametrize("normalizer", [None, {"type": "Lowercase"}])
def test_chunks_edge_case_duplicate_and_long_documents(
    spark, tokenizer_file, tmp_path, normalizer
):
    modified_path = tmp_path / "tokenizer.json"
    tokenizer_config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    modified_path.write_text(json.dumps({**tokenizer_config, "normalizer": normalizer}))
    texts = [
        *EDGE_CASE_TEXTS,
        prose(100_000, 1),
        "x" * 50_000,
        *(" a" * n for n in (62, 63, 64, 127)),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice"), (3, "another text")]
    chunks_df = tokenize_and_chunk(
        with_clashing_columns(documents(spark, rows)), str(modified_path), 0, 64
    )
    assert Counter(collect_tuples(chunks_df)) == Counter(
        reference_chunks(str(modified_path), rows, 64)
    )


def test_invalid_utf8_does_not_corrupt_other_words(spark, tokenizer_file):
    # Synthetic text, deliberately corrupted for this test.
    corrupt_df = spark.sql(
        "select 1L as doc_id, 'a ' || string(x'FF') || ' and more words' as text"
    )
    expected = reference_chunks(tokenizer_file, [(1, "a \ufffd and more words")], 2048)
    assert collect_tuples(tokenize_and_chunk(corrupt_df, tokenizer_file, 0)) == list(
        expected
    )


def test_assembled_sequences_contain_chunks_at_their_offsets(spark, tokenizer_file):
    rows = [(key, prose(key, key)) for key in range(20)]
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(spark, rows), tokenizer_file, 0, 32), 32
    )
    actual = Counter()
    for row in collect_dicts(packing.assemble_sequences(packed_df)):
        chunks = np.split(np.frombuffer(row["ids"], "<u4"), row["offsets"][1:])
        actual.update(zip(row["doc_ids"], map(np.ndarray.tobytes, chunks), strict=True))
    assert actual == Counter(
        (row[0], row[4]) for row in reference_chunks(tokenizer_file, rows, 32)
    )


def test_duplicate_rows_are_distributed_across_pools(spark):
    lengths = [(0, 7)] * 2000 + [(key, key % 100 + 1) for key in range(1, 3000)]
    df = with_clashing_columns(
        make_df(spark, LENGTHS_SCHEMA, lengths), ["pool", "row", "size", "offset"]
    )
    rows = collect_dicts(pack_chunks(df, 100, SearchConfig(pool_size=500, children=3)))
    assert sorted((row["key"], row["length"]) for row in rows) == lengths
    assert (
        count_sequences(rows, 100) < 1.04 * sum(length for _, length in lengths) / 100
    )
    assert max(Counter(row["sequence_id"] >> 32 for row in rows).values()) < 650
    assert {(row["pool"], row["row"], row["size"]) for row in rows} == {
        ("pool", "row", "size")
    }


def test_genetic_search_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    sizes = generate_triplet_sizes(60, seed=0)
    df = make_df(spark, LENGTHS_SCHEMA, enumerate(sizes.tolist()))
    packed = pack_chunks(df, 1000, SearchConfig(children=150)).toArrow()
    best_fit_count, *perturbed_counts = (
        bins.max() + 1 for bins in Island(sizes, 1000, [0]).founders()
    )
    assert (
        60
        <= count_sequences(collect_dicts(packed), 1000)
        < min(perturbed_counts)
        <= best_fit_count
    )
    assert_same_rows(
        pack_chunks(df.repartition(5), 1000, SearchConfig(children=150)), packed
    )


def optimal_bin_count(sizes, capacity):
    """Return the minimum bin count over all item orders, using dynamic programming on subsets.

    Each subset stores its minimum bin count and, for that count, the minimum load of the last bin.
    """
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        previous_states = (
            (*best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        )
        next_states = (
            (n, load + size) if load + size <= capacity else (n + 1, size)
            for n, load, size in previous_states
        )
        best.append(min(next_states))
    return best[-1][0]


def test_finds_optimum_on_small_inputs_where_best_fit_is_suboptimal(spark):
    rng, hard_cases = np.random.default_rng(0), []
    while len(hard_cases) < 3:
        sizes = -np.sort(-rng.integers(20, 50, 11))
        best_fit_count = Island(sizes, 100, [0]).founders()[0].max() + 1
        if (optimum := optimal_bin_count(sizes.tolist(), 100)) < best_fit_count:
            hard_cases.append((sizes.tolist(), optimum))
    for sizes, optimum in hard_cases:
        packed_df = pack_chunks(make_df(spark, LENGTHS_SCHEMA, enumerate(sizes)), 100)
        assert count_sequences(collect_dicts(packed_df), 100) == optimum


def test_best_packing_migrates_to_next_island(spark):
    sizes = generate_triplet_sizes(30, seed=1).tolist()
    schema = "pool int, island int, sizes array<int>, packing array<int>"
    initial_df = spark.createDataFrame([(0, 2, sizes, None)], schema)
    evolved_df = packing._run_epoch(initial_df, 1000, SearchConfig(islands=3), epoch=0)
    rows = collect_tuples(evolved_df.select("island", "packing"))
    assert [row for row in rows if row[0] != 2] == [(0, rows[0][1])]


def test_crossover_inherits_whole_donor_bins_and_assigns_each_item_once():
    def to_bin_sets(assignment):
        return {
            frozenset(np.flatnonzero(assignment == bin_id))
            for bin_id in range(assignment.max() + 1)
        }

    sizes = generate_triplet_sizes(50, seed=2)
    island = Island(sizes, 1000, [0])
    receiver, *_, donor = island.founders()
    child = island.crossover(receiver, donor)
    loads = np.bincount(child, sizes)
    assert loads.min() > 0 and loads.max() <= 1000 and len(child) == len(sizes)
    assert to_bin_sets(child) & (
        to_bin_sets(donor) - to_bin_sets(receiver)
    ) and to_bin_sets(child) & to_bin_sets(receiver)


def test_handles_full_capacity_chunks_invalid_lengths_and_empty_input(
    spark, tokenizer_file
):
    rows = collect_dicts(
        pack_chunks(
            make_df(spark, LENGTHS_SCHEMA, enumerate([10, 10, None, 0, 11])), 10
        )
    )
    assert count_sequences([row for row in rows if row["key"] < 2], 10) == 2
    assert [row["sequence_id"] for row in rows if row["key"] >= 2] == [None] * 3
    assert (
        collect_tuples(
            pack_chunks(tokenize_and_chunk(documents(spark, []), tokenizer_file, 0))
        )
        == []
    )
