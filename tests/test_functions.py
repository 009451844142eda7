"""Tests for column expressions against hand-computed cases and pure Python references."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pacekeeper.functions import clauses, dates, geo, numbers
from pacekeeper.functions.dates import Period
from pacekeeper.functions.pacing import PacingPolicy
from pacekeeper.operators.proposals import propose_throttles, with_datediff
from tests.support import AGE, make_df, collect_sorted_tuples, table, collect_tuples

RULE_PARSING_CASES = {
    "AGE%100 >= 20": ("20", 20, "single"),
    "AGE%100<05": ("5", 5, "single"),
    "AGE%100 > 000": ("0", 0, "single"),
    "AGE%1000 > 999": ("999", 999, "single"),
    "AGE%100 > 99999999999999999999": ("99999999999999999999", None, "single"),
    "AGE%100 > 20 OR AGE%10 <= 20": ("20", 20, "repeated"),
    "AGE%100 > 05 OR AGE%100 > 05": ("05", 5, "repeated"),
    "AGE%100 > 20 OR AGE%100 > 30": ("multiple datediffs", None, "conflict"),
    "AGE%100 > 5 OR AGE%100 > 05": ("multiple datediffs", None, "conflict"),
    "AGE%100 == 20": ("0", 0, "none"),
    "AGE%100 <> 20": ("0", 0, "none"),
    "AGE % 100 > 20": ("0", 0, "none"),
    " " * 100_000 + "AGE%100 > 8": ("8", 8, "single"),
    "": ("0", 0, "none"),
    None: ("0", 0, "none"),
}

# (thresholds, projected %, month-to-date %, campaign, expected (raw, restricted, final) proposals)
PROPOSAL_CASES = [
    ([20], 120, 50, "plain", (31.3, 31.3, 31.3)),
    ([20], 103, 50, "plain", (20, 20, 20)),
    ([20], 50, 50, "plain", (-64.8, 0, 0)),
    ([20], 50, 110, "plain", (-64.8, 0, 0)),
    ([20], 120, 100, "plain", (31.3, 999, 999)),
    ([20, 20], 120, 110, "plain", (31.3, 31.3, 31.3)),
    ([20], 120, 110, "A Survey Control", (31.3, None, None)),
    ([99], 120, 110, "plain", (None, None, None)),
    ([999], 120, 50, "plain", (None, None, None)),
    ([500], 120, 50, "plain", (443.3, 99, 99)),
    ([100], 120, 50, "plain", (100, None, None)),
    ([], 103, 110, "plain", (0, None, None)),
    ([], 104, 50, "plain", (1, None, None)),
    ([], 104, 100, "plain", (1, 999, 999)),
    ([], 80, 50, "plain", (-28.8, 0, 0)),
    ([], 150, 50, "plain", (31.3, 31.3, 31.3)),
    ([20, 30], 120, 110, "plain", (None, None, None)),
    ([2**63], 120, 110, "plain", (None, 999, 999)),
    ([20], None, 110, "plain", (None, 999, 999)),
    ([20], 0, 50, "plain", (None, None, None)),
    ([20], 120, None, "plain", (31.3, 31.3, 31.3)),
    ([20], 120, 110, "subscription", (31.3, 999, 0)),
    ([], 150, 50, "subscription", (31.3, 31.3, None)),
    ([999], 120, 50, "maxed out", (None, None, 0)),
    ([20, 30], 120, 50, "maxed out", (None, None, 0)),
]


def compute_proposal_stages(spark, cases, **policy_kwargs):
    """Return the raw, restricted and final proposal for each case."""
    rows = [
        (
            index,
            campaign,
            " OR ".join(f"{AGE}%100 > {threshold}" for threshold in thresholds),
            projected_pct,
            mtd_pct,
            " True" if campaign == "subscription" else "False",
        )
        for index, (thresholds, projected_pct, mtd_pct, campaign, *_) in enumerate(
            cases
        )
    ]
    schema = (
        "place int, campaign string, datediffs string, projected_pct double, mtd_pct double,"
        " subscription_program string"
    )
    maxed_out_df = table(spark, "maxed_out", [{"campaign": "maxed out"}] * 2)
    proposals_df = propose_throttles(
        make_df(spark, schema, rows), maxed_out_df, PacingPolicy(**policy_kwargs)
    )
    stages_df = proposals_df.select(
        "place", "raw_proposal", "restricted_proposal", "proposed_datediff"
    )
    return [row[1:] for row in collect_sorted_tuples(stages_df)]


def test_thresholds_are_parsed_and_classified(spark):
    rules_df = make_df(
        spark,
        "datediffs string",
        [(r and r.replace("AGE", AGE),) for r in RULE_PARSING_CASES],
    )
    assert collect_tuples(with_datediff(rules_df).drop("datediffs")) == list(
        RULE_PARSING_CASES.values()
    )


def test_pacing_rules_produce_expected_proposals(spark):
    assert compute_proposal_stages(spark, PROPOSAL_CASES) == [
        case[-1] for case in PROPOSAL_CASES
    ]


def test_policy_overrides_goal_and_pauses_repeated_thresholds(spark):
    cases = [([20], 100, 50, "plain"), ([20, 20], 100, 110, "plain")]
    assert compute_proposal_stages(spark, cases, goal_pct=110, pause_repeated=True) == [
        (12, 12, 12),
        (12, 999, 999),
    ]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    cases=st.lists(
        st.tuples(
            st.lists(st.integers(0, 2**64), max_size=2),
            st.none() | st.floats(allow_nan=False),
            st.none() | st.floats(0, 300),
            st.sampled_from(["plain", "A Survey Control", "subscription"]),
        ),
        min_size=40,
    )
)
def test_final_proposal_is_null_paused_or_in_range(spark, cases):
    for _, _, final in compute_proposal_stages(spark, cases):
        assert final in (None, 999) or 0 <= final <= 100


def test_replace_threshold_preserves_rest_of_rule(spark):
    rule = f"$1 \\ ({AGE}%100 >=\n05) OR {AGE}%7<3 OR {AGE}%100 == 4"
    df = make_df(spark, "rule string, threshold bigint", [(rule, 12)])
    expected = f"$1 \\ ({AGE}%100 >=\n12) OR {AGE}%7<12 OR {AGE}%100 == 4"
    assert collect_tuples(
        df.select(clauses.replace_threshold("rule", "threshold"))
    ) == [(expected,)]


def test_rounding_modes_differ_only_on_ties(spark):
    df = make_df(
        spark, "x double", [(0.125,), (0.375,), (-0.125,), (0.126,), (-0.001,)]
    )
    x = F.col("x")
    rounded = collect_tuples(
        df.select(numbers.round_half_even(x, 2), numbers.round_half_away(x, 2))
    )
    assert rounded == [(0.12, 0.13), (0.38, 0.38), (-0.12, -0.13), (0.13, 0.13), (0, 0)]
    assert str(rounded[-1]) == "(0.0, 0.0)"


def test_datekey_to_date_matches_python_dates(spark):
    def parse_datekey(key):
        try:
            return (
                date(key // 10_000, key // 100 % 100, key % 100)
                if key >= 10**7
                else None
            )
        except ValueError:
            return None

    keys = [
        year * 10_000 + month_day
        for year in (24, 1900, 2023, 2024, 9999)
        for month_day in range(1400)
    ]
    keys += [-20240201, 2**31 - 1, -(2**31)]
    dates_df = make_df(spark, "datekey int", [(key,) for key in keys]).select(
        dates.datekey_to_date()
    )
    assert collect_tuples(dates_df) == [(parse_datekey(key),) for key in keys]


@pytest.mark.parametrize(
    "day, length",
    [(date(2024, 2, 15), 29), (date(2023, 2, 1), 28), (date(2024, 4, 30), 30)],
)
def test_month_of_any_length_splits_at_report_date(day, length):
    month = Period.month_of(day)
    assert len(month) == length
    assert (
        Period.month_to_date(day).days() + Period.rest_of_month(day).days()
        == month.days()
    )


def test_business_hours_skip_nights_and_weekends():
    monday_morning = datetime(2024, 2, 19, 10, 30)
    hours = dates.last_business_hours(monday_morning, 3)
    assert hours == [
        datetime(2024, 2, 16, 15),
        datetime(2024, 2, 16, 16),
        datetime(2024, 2, 19, 9),
    ]


def test_extracts_codes_and_state_from_addresses(spark):
    expected = {
        "Town, NY, 00501-1234": (["NY", "00501"], "NY"),
        "Unit 4, CANTON, oh 44702": (["CA", "oh"], "OH"),
        "Town,NY,00501": ([], "NY"),
        "Town, NY, 00501\n": (["NY", "00501"], None),
        "Town, 0050": ([], None),
    }
    addresses_df = make_df(
        spark, "city_state_zip string", [(address,) for address in expected]
    )
    result_df = addresses_df.select(
        geo.extract_address_codes(), geo.extract_address_state()
    )
    assert collect_tuples(result_df) == list(expected.values())
