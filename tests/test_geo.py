"""Tests for geo lists: validation, exact rule text, export and near-duplicate families."""

import random
import re
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pacekeeper.operators import geo_audience, geo_lists, geo_similarity
from tests.support import collect_sorted_tuples, table, collect_tuples, warehouse

EXPECTED_RULE = """(
        (
               ContainsAny(
                       PatientAnswer("Contact.CityStateZip"),
                               ", ny|
                               , 00501|
                               , ny",
                       "|"
               )
        )
)"""

# Synthetic list tokens: codes and short random strings of digits, letters and whitespace.
TOKEN_STRATEGY = st.sampled_from(["aÑ", " 00501\t"]) | st.text(
    "0٣aÑ- \n\N{NO-BREAK SPACE}", max_size=6
)


def make_geo_lists(spark, texts):
    rows = [{"list_id": list_id, "raw": raw} for list_id, raw in enumerate(texts)]
    return table(spark, "geo_lists", rows)


def test_list_is_rejected_at_first_invalid_token(spark):
    expected = {
        "00501,1234,ABC": (1, "1234"),
        "00501-6789": (0, "00501-6789"),
        "A1": (0, "A1"),
        "00501,": (1, ""),
        "NY, 005 01 ": (1, "005 01"),
        "": (0, ""),
        None: (0, ""),
    }
    lists_df = make_geo_lists(spark, expected)
    assert collect_tuples(
        geo_lists.rejections(lists_df).select("pos", "token")
    ) == list(expected.values())
    assert collect_tuples(geo_lists.rules(lists_df)) == []


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.lists(TOKEN_STRATEGY, max_size=4).map(",".join), min_size=50))
def test_every_list_gets_either_a_rule_or_a_rejection(spark, texts):
    def is_valid(text):
        return all(
            re.fullmatch(r"\s*(\d{5}|[aÑ]{2})\s*", token) for token in text.split(",")
        )

    lists_df = make_geo_lists(spark, texts)
    for transform, expect_valid in [
        (geo_lists.rules, True),
        (geo_lists.rejections, False),
    ]:
        expected = [
            (list_id,)
            for list_id, text in enumerate(texts)
            if is_valid(text) == expect_valid
        ]
        assert collect_sorted_tuples(transform(lists_df).select("list_id")) == expected


def test_multi_address_members_count_once_per_matching_list(spark):
    codes = ["AB", "CD", "EF", "00001", "00002", "00003", "00004"]
    code_sets = [
        set(subset) for size in range(8) for subset in combinations(codes, size)
    ]
    member_code_sets = [*code_sets, *code_sets[::3]]
    rows = [
        {"member_id": member_id, "city_state_zip": f"Town, {code}"}
        for member_id, member_codes in enumerate(member_code_sets)
        for code in member_codes or [""]
    ]
    inputs = make_geo_lists(spark, map(",".join, code_sets[1:])), table(
        spark, "audience", rows
    )
    reach_df = geo_audience.compute_list_reach(*inputs).select("list_id", "members")
    load_df = geo_audience.compute_targeting_load(*inputs).select("member_id", "lists")
    for df, left_sets, right_sets in (reach_df, code_sets[1:], member_code_sets), (
        load_df,
        member_code_sets,
        code_sets,
    ):
        expected = [
            sum(bool(left & right) for right in right_sets) for left in left_sets
        ]
        assert collect_sorted_tuples(df) == list(enumerate(expected))


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_similar_lists_match_brute_force_jaccard_on_all_subsets(spark, threshold):
    codes = ["AB", "CD", "00001", "00002", "00003", "00004", "00005"]
    code_sets = [
        set(subset) for size in range(1, 8) for subset in combinations(codes, size)
    ]
    pairs_df = geo_similarity.find_similar_lists(
        make_geo_lists(spark, map(",".join, code_sets)), threshold
    )
    assert collect_sorted_tuples(pairs_df.drop("similarity")) == [
        (a, b, len(code_sets[a] & code_sets[b]))
        for a, b in combinations(range(len(code_sets)), 2)
        if Fraction(len(code_sets[a] & code_sets[b]), len(code_sets[a] | code_sets[b]))
        >= threshold
    ]


def test_families_are_connected_components_of_similar_pairs(spark):
    rng = random.Random(5)
    code_sets = [set(rng.sample(range(13), rng.randint(4, 9))) for _ in range(300)]
    family_ids = list(range(len(code_sets)))
    for a, b in combinations(range(len(code_sets)), 2):
        if 5 * len(code_sets[a] & code_sets[b]) >= 4 * len(code_sets[a] | code_sets[b]):
            min_id, max_id = sorted([family_ids[a], family_ids[b]])
            family_ids = [
                min_id if family_id == max_id else family_id for family_id in family_ids
            ]
    lists_df = make_geo_lists(
        spark, (",".join(f"{code:05d}" for code in codes) for codes in code_sets)
    )
    assert collect_sorted_tuples(
        geo_similarity.find_list_families(lists_df, Fraction(4, 5))
    ) == [
        (list_id, family_id, family_ids.count(family_id))
        for list_id, family_id in enumerate(family_ids)
    ]


def test_many_near_duplicates_form_one_family_without_pairwise_join(spark):
    codes = [f"{code:05d}" for code in range(50)]
    lists_df = make_geo_lists(
        spark, (",".join(subset) for subset in combinations(codes, 47))
    )
    families_df = geo_similarity.find_list_families(lists_df, Fraction(4, 5))
    assert collect_tuples(families_df.drop("list_id").distinct()) == [(0, 19_600)]


def test_long_edit_chain_and_many_exact_duplicates_form_one_family(spark):
    chain = [
        ",".join(f"{code:05d}" for code in range(start, start + 9))
        for start in range(60)
    ]
    lists_df = make_geo_lists(spark, ["AB", *reversed(chain), *[chain[30]] * 20_000])
    families_df = geo_similarity.find_list_families(lists_df, Fraction(4, 5))
    assert collect_sorted_tuples(families_df.drop("list_id").distinct()) == [
        (0, 1),
        (1, 20_060),
    ]
