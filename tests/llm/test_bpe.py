"""Tests that byte-level BPE matches tiktoken and round-trips losslessly."""

import hashlib
import random
import re
import sys

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from pacekeeper.llm import bpe, jobs, long_words, word_cache
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import collect_sorted_tuples, collect_tuples


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(jobs.resolve_tokenizer_path(jobs.RANKS_FILE))


def make_codec(ranks):
    return bpe.BpeCodec(ranks, bpe.split_pattern())


def make_reference_encoder(ranks):
    pattern = word_cache.SPLIT_PATTERN
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def test_sample_matches_tiktoken_and_round_trips(
    spark, sample, sample_documents, ranks
):
    def expected_row(doc_id, text):
        ids = encode(text)
        return (
            doc_id,
            len(ids) // 4,
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )

    encode = make_reference_encoder(ranks)
    expected = sorted(expected_row(*document) for document in sample_documents)
    assert collect_sorted_tuples(jobs.run_bpe_round_trip(spark, sample)) == expected


def test_edge_case_duplicate_and_long_texts_round_trip(spark, ranks):
    long_word = prose(20_000, 2).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        prose(150_000, 1),
        long_word,
        "a" * 256,
        "a" * 257,
        " " * 5000,
        "=" * 9999,
    ]
    rows = [(None, "twice"), (None, "twice"), *enumerate(texts)]
    df = with_clashing_columns(documents(spark, rows))
    encoded_df = df.withColumn("ids", bpe.encode_text(ranks, "text"))
    result_df = encoded_df.select("doc_id", "ids", bpe.decoded(ranks, "ids"))
    encode = make_reference_encoder(ranks)
    assert collect_sorted_tuples(result_df) == [
        (doc_id, encode(t), (t or "").encode()) for doc_id, t in rows
    ]
    assert (
        collect_tuples(documents(spark, []).select(bpe.round_trip(ranks, "text"))) == []
    )


def test_random_texts_match_tiktoken_when_cache_overflows(ranks, monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 20_000)
    rng = random.Random(0)
    codec = make_codec(ranks)
    encode = make_reference_encoder(ranks)
    fragments = [
        *"   \n\t''sStT1.é\u00a0\u0085\u1680\u2003\u3000\x1c\x7f€中٣😀",
        "re",
        "ll",
        "the",
    ]
    for size in (0, 1, 2, 5, 12, 30):
        texts = ["".join(rng.choices(fragments, k=size)) for _ in range(2000)]
        ids = codec.encode(pa.array(texts, pa.binary()))
        assert ids.to_pylist() == list(map(encode, texts))
        assert codec.decode(ids).cast(pa.string()).to_pylist() == texts


def test_split_pattern_matches_tiktoken_for_every_code_point():
    # With these ranks, a prefix merges with the next byte unless the pattern splits between them.
    prefixes = "a1!"
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += [
        prefix.encode() + bytes([byte])
        for prefix in prefixes
        for byte in range(128, 256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    pair_pattern = re.compile(b"[%b][\x80-\xff]" % prefixes.encode())
    chars = [
        chr(n) for n in range(128, sys.maxunicode + 1) if not 0xD800 <= n <= 0xDFFF
    ]
    for prefix in prefixes:
        text = "".join(f"{prefix}{char}\n" for char in chars)
        expected_ids = np.frombuffer(make_reference_encoder(ranks)(text), "<u4")
        actual_pairs = pair_pattern.findall(
            "\0".join(re.findall(bpe.split_pattern(), text)).encode()
        )
        assert [ranks[pair] for pair in actual_pairs] == expected_ids[
            expected_ids > 255
        ].tolist()


def test_recently_added_unicode_characters_match_tiktoken(ranks):
    code_points = [*range(0x900), *range(0xA7C0, 0xA800), *range(0x10000, 0x34000, 37)]
    texts = [
        f"{chr(code_point)}'s 1{chr(code_point)} x{chr(code_point)}"
        for code_point in code_points
    ]
    ids = make_codec(ranks).encode(pa.array(texts, pa.binary()))
    assert ids.to_pylist() == list(map(make_reference_encoder(ranks), texts))


def test_long_words_are_encoded_in_few_calls_with_bounded_windows(ranks, monkeypatch):
    rng = random.Random(0)
    codec = make_codec(ranks)
    window_sizes = []
    original_windows = codec._windows
    monkeypatch.setattr(
        codec,
        "_windows",
        lambda w: window_sizes.append(max(map(len, w))) or original_windows(w),
    )
    texts = [
        "".join(rng.choices(alphabet, k=3000))
        for alphabet in ("acgt", "中文没有空格的一是", "07")
    ]
    texts += [
        "b" + "a" * 300_000,
        "x" + "hahe" * 50_000,
        *("-" * size for size in range(250, 300)),
    ]
    ids = codec.encode(pa.array(texts, pa.binary()))
    assert ids.to_pylist() == list(map(make_reference_encoder(ranks), texts))
    assert len(window_sizes) < 8 and max(window_sizes) <= 2 * long_words.WINDOW_BYTES


@pytest.mark.parametrize("window, overlap", [(3, 1), (5, 3), (256, 64)])
def test_merges_leftmost_on_ties_and_handles_ranks_not_ordered_by_length(
    monkeypatch, window, overlap
):
    for module in bpe, long_words:
        monkeypatch.setattr(module, "WINDOW_BYTES", window)
    monkeypatch.setattr(long_words, "OVERLAP_BYTES", overlap)
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += [b"aab", b"aa", b"ab", b"bab", b"bbb", b"aaaa"]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = [
        f"{number:b}"[1:].translate({48: "a", 49: "b"}) for number in range(1, 4096)
    ]
    ids = make_codec(ranks).encode(pa.array(texts, pa.binary()))
    assert ids.to_pylist() == list(map(make_reference_encoder(ranks), texts))


def test_decode_rejects_unknown_and_malformed_token_ids(ranks):
    codec = make_codec(ranks)
    with pytest.raises(Exception, match="unknown token id 60000"):
        codec.decode(pa.array([np.array([5, 60_000], "<u4").tobytes()]))
    with pytest.raises(ValueError, match="4 bytes"):
        codec.decode(pa.array([b"abc"]))
