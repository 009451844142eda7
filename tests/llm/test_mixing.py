"""Test source mixing against exact fractional targets and systematic sampling error bounds."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from pacekeeper.cluster import joins
from pacekeeper.llm import jobs
from pacekeeper.llm.mixing import assign_round_robin_weights, apply_mix_plan, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    with_clashing_columns,
    without_broadcasts,
)
from tests.support import make_df, collect_sorted_tuples, collect_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes):
    """Allocate 150% of the total size by weights 3, 1, 2, redistributing any excess over the 2x cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([3, 1, 2])))
    targets = dict.fromkeys(sorted_sources, 0)
    excess = Fraction(3, 2) * sum(sizes.values())
    while excess:
        for source, weight in weights.items():
            targets[source] += excess * weight / sum(weights.values())
        capped_sources = [
            source for source in weights if targets[source] > 2 * sizes[source]
        ]
        excess = sum(targets[source] - 2 * sizes[source] for source in capped_sources)
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]
    return targets


def assert_valid_plan(plan, rows):
    expected_sizes = [
        (key, source, len((text or "").encode().split())) for key, source, text in rows
    ]
    result = collect_dicts(plan)
    sizes = Counter()
    by_source = defaultdict(list)
    assert Counter(
        (row["doc_id"], row["source"], row["size"]) for row in result
    ) == Counter(expected_sizes)
    for row in result:
        sizes[row["source"]] += row["size"]
        by_source[row["source"]].append(row)
    for source, target in reference_targets(sizes).items():
        source_rows, rate = by_source[source], target / (sizes[source] or 1)
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert math.floor(rate) <= row["copies"] <= math.ceil(rate)
            assert row["taken"] == row["copies"] * row["size"]
        assert (
            abs(sum(row["copies"] for row in source_rows) - rate * len(source_rows)) < 1
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )


def plan_mix_with_cycled_weights(df, **options):
    return plan_mix(df, assign_round_robin_weights(df, [3, 1, 2]), 1.5, **options)


def generate_skewed_documents(count, num_sources):
    """Generate documents with heavy-tailed sizes, half of them from a single source."""
    rng = random.Random(count)
    sources = [f"s{rng.randrange(num_sources) * (key % 2)}" for key in range(count)]
    return [
        (key, source, "w " * int(rng.paretovariate(1.2) * 5))
        for key, source in enumerate(sources)
    ]


def test_sample_mix_plan_is_valid(spark, sample):
    rows = collect_tuples(
        jobs.read_table(spark, sample, "documents").select("doc_id", "source", "text")
    )
    assert_valid_plan(jobs.source_mix(spark, sample), rows)


def test_plan_for_skewed_sources_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 200)
    rows = generate_skewed_documents(4000, 300)
    no_broadcast_spark = without_broadcasts(spark)
    no_broadcast_spark.conf.set("spark.sql.shuffle.partitions", "13")
    plan = plan_mix_with_cycled_weights(
        make_df(spark, DOCUMENTS_SCHEMA, rows)
    ).toArrow()
    assert_valid_plan(plan, rows)
    repartitioned_plan = plan_mix_with_cycled_weights(
        make_df(no_broadcast_spark, DOCUMENTS_SCHEMA, rows[::-1]).repartition(5)
    )
    assert collect_sorted_tuples(repartitioned_plan) == collect_sorted_tuples(plan)
    assert collect_sorted_tuples(
        plan_mix_with_cycled_weights(make_df(spark, DOCUMENTS_SCHEMA, rows), seed=1)
    ) != collect_sorted_tuples(plan)


def test_edge_case_duplicate_and_long_rows_are_emitted_as_planned(spark):
    sources = cycle([None, "", "Z", "a", "￿", "😀", "a "])
    rows = [(key, next(sources), text) for key, text in enumerate(EDGE_CASE_TEXTS * 3)]
    rows += [
        (40, "wordless", None),
        (None, "a", "no id"),
        *[(41, "Z", "said again")] * 9,
    ]
    rows += [(41, "Z", "another text"), (42, "", "long " * 300_000)]
    df = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), ["size", "copies", "key", "row"]
    )
    plan = plan_mix_with_cycled_weights(df)
    assert_valid_plan(plan, rows)
    mixed_df = apply_mix_plan(df, plan)
    planned_copies = Counter()
    for row in collect_dicts(plan):
        planned_copies[row["doc_id"], row["size"]] += row["copies"]
    emitted = (
        (key, len((text or "").encode().split()))
        for key, _, text, *_ in collect_tuples(mixed_df)
    )
    assert mixed_df.columns == df.columns and Counter(emitted) == planned_copies


def test_handles_missing_or_duplicate_weights_and_unreachable_targets(spark):
    df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(key, "abcd"[key % 4], "one two") for key in range(400)],
    )
    weights_df = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 0.25), ("a", 0.5), ("b", 0.25), ("c", None), ("x", 9.0)],
    )
    for scale, expected in (0.5, [300, 100, 0, 0]), (9, [600, 600, 0, 0]):
        totals_df = (
            plan_mix(df, weights_df, scale, max_copies=3).groupBy("source").sum("taken")
        )
        assert collect_sorted_tuples(totals_df) == list(
            zip("abcd", expected, strict=True)
        )


def test_handles_empty_or_blank_input_and_rejects_negative_scale(spark):
    for rows in [], [(1, "a", None), (2, None, " ")]:
        assert_valid_plan(
            plan_mix_with_cycled_weights(make_df(spark, DOCUMENTS_SCHEMA, rows)), rows
        )
    with pytest.raises(ValueError, match="scale"):
        plan_mix(
            make_df(spark, DOCUMENTS_SCHEMA, []),
            make_df(spark, WEIGHTS_SCHEMA, []),
            scale=-1,
        )
