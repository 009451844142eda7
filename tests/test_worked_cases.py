"""Edge-case tests that run jobs on small inputs and compare against hand-computed results."""

from datetime import date, datetime, timedelta
from itertools import count

import pytest

from pacekeeper.functions.campaigns import TEN_HOUR_MONITOR
from pacekeeper.functions.dates import date_to_datekey
from pacekeeper.operators import follow_up
from pacekeeper.plans import audiences, delivery, geo, steps, throttles, upkeep
from tests.support import (
    AGE,
    forecast,
    make_df,
    make_hit,
    collect_sorted_tuples,
    table,
    collect_tuples,
    warehouse,
)

ONE_MICROSECOND = timedelta(microseconds=1)
CHANGE_IDS = count()


def february_timestamp(day, hour=0):
    return datetime(2024, 1, 31, hour) + timedelta(days=day)


def make_change(campaign, changed_ts, setting, new_value):
    row = {
        "change_id": next(CHANGE_IDS),
        "campaign": campaign,
        "changed_ts": changed_ts,
    }
    return {**row, "setting": setting, "new_value": new_value}


def throttle(campaign, changed_ts, *thresholds):
    return make_change(
        campaign,
        changed_ts,
        "datediffs",
        " or ".join(f"{AGE}%100 > {n}" for n in thresholds),
    )


def make_timed_hit(campaign, session_id, hit_ts, **overrides):
    return make_hit(
        campaign, session_id, date_to_datekey(hit_ts), hit_ts=hit_ts, **overrides
    )


def make_member(member_id, age_days, as_of, address=None):
    date_of_birth = as_of.date() - timedelta(days=age_days)
    return {
        "member_id": member_id,
        "date_of_birth": date_of_birth,
        "city_state_zip": address,
    }


def test_pause_latency_starts_from_rule_in_effect_when_target_is_met(spark):
    changes = {
        "before": [(february_timestamp(27), 999)],
        "in march": [(february_timestamp(30, 15), 99)],
        "never": [(february_timestamp(28, 16), 50)],
        "reopened": [(february_timestamp(28, 8), 999), (february_timestamp(28, 9), 0)],
        "soon": [(february_timestamp(28, 17), 999)],
    }
    session_starts = [
        february_timestamp(1),
        february_timestamp(28, 15),
        february_timestamp(28, 16),
        february_timestamp(29),
    ]
    tables = warehouse(
        spark,
        monitor_output=[forecast(name, delivery_target=2) for name in changes],
        campaign_hits=[
            make_timed_hit(name, *session)
            for name in changes
            for session in enumerate(session_starts)
        ],
        campaign_changes=[
            throttle(name, *change) for name in changes for change in changes[name]
        ],
    )
    rows = collect_sorted_tuples(throttles.pause_latency(spark, tables))
    assert {row[1:3] for row in rows} == {(2, february_timestamp(28, 15))}
    assert [(row[0], *row[4:]) for row in rows] == [
        ("before", "already paused", 0, 0),
        ("in march", "paused later", 48, 2),
        ("never", "never paused", None, 2),
        ("reopened", "never paused", None, 2),
        ("soon", "paused", 2, 1),
    ]


def test_proposal_is_overruled_only_by_change_in_opposite_direction(spark):
    cases = [
        (30.5, [31], "applied"),
        (999.0, [99], "applied"),
        (30.5, [25], "followed"),
        (30.5, [20], "ignored"),
        (30.5, [], "ignored"),
        (30.5, [10], "overruled"),
        (30.5, [30, 40], "unreadable"),
    ]
    schema = "campaign string, datediff_value bigint, proposed_datediff double"
    proposals_df = make_df(
        spark, schema, [(str(i), 20, case[0]) for i, case in enumerate(cases)]
    )
    changes = [
        throttle(str(i), february_timestamp(16), *thresholds)
        for i, (_, thresholds, _) in enumerate(cases)
        if thresholds
    ]
    changes_df = table(spark, "campaign_changes", changes)
    result_df = follow_up.measure_proposal_uptake(
        proposals_df, changes_df, february_timestamp(15), timedelta(days=7)
    )
    assert [row[-1] for row in collect_sorted_tuples(result_df)] == [
        outcome for *_, outcome in cases
    ]


def test_flights_follow_assignments_and_are_classified_by_last_week_of_activity(spark):
    assignments = {
        1: "unassigned",
        2: "assigned",
        3: "assigned",
        4: "unassigned",
        5: None,
    }
    flight_starts = {
        "running": february_timestamp(1),
        "starting": february_timestamp(8),
        "too late": february_timestamp(15),
    }
    hit_times = [
        february_timestamp(2) - ONE_MICROSECOND,
        february_timestamp(2),
        february_timestamp(4) - ONE_MICROSECOND,
        february_timestamp(4),
        february_timestamp(8) - ONE_MICROSECOND,
    ]
    tables = warehouse(
        spark,
        campaign_changes=[
            *(
                make_change("A", february_timestamp(day), "assignment", value)
                for day, value in assignments.items()
            ),
            *(
                make_change(name, start_ts, "assignment", "assigned")
                for name, start_ts in flight_starts.items()
            ),
        ],
        campaign_hits=[
            *(make_timed_hit("A", *hit) for hit in enumerate(hit_times)),
            make_timed_hit("running", None, february_timestamp(8)),
            make_timed_hit("starting", 1, february_timestamp(15)),
        ],
    )
    assert collect_sorted_tuples(delivery.campaign_flights(spark, tables)) == [
        (
            "A",
            1,
            february_timestamp(2),
            february_timestamp(4),
            2,
            february_timestamp(4) - ONE_MICROSECOND,
            "ended",
        ),
        (
            "A",
            2,
            february_timestamp(5),
            None,
            1,
            february_timestamp(8) - ONE_MICROSECOND,
            "stalled",
        ),
        (
            "running",
            1,
            february_timestamp(1),
            None,
            0,
            february_timestamp(8),
            "running",
        ),
        ("starting", 1, february_timestamp(8), None, 0, None, "starting"),
    ]


def test_replay_keeps_earlier_hits_and_filters_later_hits_by_age(spark):
    as_of = february_timestamp(15)
    forecast_row = forecast("A", delivery_target=10, projected_over_under_budget=1.2)
    session_members = [(1, 30), (2, 31), (3, 30), (3, 31), (4, 30), (4, None), (5, -1)]
    tables = warehouse(
        spark,
        monitor_output=[forecast_row | {"datediffs": f"{AGE}%100 > 20"}],
        audience=[make_member(age, age, as_of) for age in (30, 31, -1)],
        campaign_hits=[
            make_timed_hit("A", 0, as_of - ONE_MICROSECOND, member_id=30),
            *(
                make_timed_hit("A", session_id, as_of, member_id=member_id)
                for session_id, member_id in session_members
            ),
        ],
    )
    assert collect_tuples(throttles.proposal_outcome_replay(spark, tables)) == [
        ("A", 31, 10, 3, 2, 1, 30)
    ]


def test_proposal_backfill_uses_only_loads_and_changes_before_each_day(spark, folder):
    def run_backfill(hits, **options):
        snapshot = {
            "campaign": "A",
            "monitor_name": TEN_HOUR_MONITOR,
            "projected_engagements": 12,
        }
        snapshot_keys = [
            {"snapshot_id": day, "snapshot_date": date(2024, 2, day)} for day in (5, 12)
        ]
        tables = warehouse(
            spark,
            monitor_history=[
                snapshot | key | {"delivery_target": 10} for key in snapshot_keys
            ],
            campaign_hits=[
                make_hit("A", i, datekey, loaded_ts=ts)
                for i, (datekey, ts) in enumerate(hits)
            ],
            campaign_changes=[
                throttle("A", february_timestamp(5) - ONE_MICROSECOND, 20),
                make_change("A", february_timestamp(5), "custom_target", "2"),
                make_change("A", february_timestamp(6), "custom_target", "tbd"),
            ],
        )
        stored_df = upkeep.proposal_history_backfill(
            spark, tables, folder.path, **options
        )
        return [row[2:] for row in collect_sorted_tuples(stored_df)]

    hits = [
        (20240229, february_timestamp(-3)),
        (20240201, february_timestamp(5)),
        (20240131, february_timestamp(1)),
    ]
    assert run_backfill(hits) == [(10, 1, 10, 120, 20, 31.3), (2, 2, 100, 600, 20, 999)]
    updated_hits = [*hits, (20240202, february_timestamp(2))]
    assert [
        row[1] for row in run_backfill(updated_hits, rebuild_days=[date(2024, 2, 12)])
    ] == [1, 3]
    assert [row[1] for row in run_backfill(updated_hits)] == [2, 3]


def test_change_effect_windows_include_start_and_exclude_end(spark):
    hit_times = [
        february_timestamp(day) - offset * ONE_MICROSECOND
        for day in (3, 10, 17)
        for offset in (1, 0)
    ]
    tables = warehouse(
        spark,
        campaign_changes=[
            throttle("A", february_timestamp(day), n)
            for day, n in [(1, 5), (2, 5), (10, 40)]
        ],
        campaign_hits=[
            make_timed_hit("A", *hit)
            for hit in [*enumerate(hit_times), (1, february_timestamp(11))]
        ],
    )
    result_df = throttles.throttle_change_effect(spark, tables).drop("change_id")
    assert collect_tuples(result_df) == [("A", february_timestamp(10), 5, 40, 2, 3)]


def test_compliance_checks_single_clause_rule_in_effect_at_hit_time(spark):
    noon = february_timestamp(10, 12)
    evening = february_timestamp(10, 20)
    hits = [
        (noon - ONE_MICROSECOND, 140),
        (noon, 140),
        (noon, 141),
        (noon, -1),
        (noon, None),
        (evening, 140),
    ]
    tables = warehouse(
        spark,
        campaign_changes=[
            throttle("A", *change)
            for change in [(noon, 0), (noon, 40), (evening, 1, 2)]
        ],
        audience=[make_member(age, age, noon) for age in (140, 141, -1)],
        campaign_hits=[
            make_timed_hit("A", 1, hit_ts, member_id=member_id)
            for hit_ts, member_id in hits
        ],
    )
    assert collect_tuples(throttles.throttle_compliance(spark, tables)) == [
        ("A", 6, 2, 1)
    ]


def test_members_matching_multiple_geo_entries_are_counted_once(spark):
    addresses = {
        20: ["Town, NY, 10001"],
        19: ["Town, NY, 10002"],
        21: ["Town, NJ, 20001", "Town, CT, 30001"],
        22: ["Town, NY, 10002", "Town, NJ, 20001"],
        -5: ["Town, CT, 30001"],
        50: ["Town, NJ, 20002"],
    }
    tables = warehouse(
        spark,
        geo_lists=[
            {"list_id": 1, "campaign": "A", "raw": "NY, 10001, 20001, 30001, 20001"}
        ],
        audience=[
            make_member(age, age, february_timestamp(15), address)
            for age in addresses
            for address in addresses[age]
        ],
        monitor_output=[forecast("A", datediffs=f"{AGE}%100 > 20")],
        campaign_hits=[
            make_hit("A", 1, 20240214, member_id=21),
            make_hit("A", 2, 20240215, member_id=22),
        ],
    )
    assert collect_tuples(geo.eligible_audience(spark, tables)) == [("A", 20, 5, 3, 2)]
    assert collect_tuples(geo.geo_list_reach(spark, tables)) == [(1, 4, 5, 5 / 6)]


def test_shared_sessions_are_split_evenly_between_underdelivering_campaigns(spark):
    sessions = {"A": range(10), "B": range(6, 10), "alone": range(100, 300)}
    tables = warehouse(
        spark,
        monitor_output=[forecast(name, delivery_target=100) for name in sessions],
        campaign_hits=[
            make_hit(name, session_id, 20240131)
            for name in sessions
            for session_id in sessions[name]
        ],
    )
    result_df = audiences.shared_session_allocation(spark, tables)
    assert collect_sorted_tuples(
        result_df.select("campaign", "admit_rate", "expected_sessions")
    ) == [
        ("A", 1, 8),
        ("B", 1, 2),
        ("alone", pytest.approx(0.515), pytest.approx(103)),
    ]


def test_rolling_week_counts_distinct_sessions_over_seven_days(spark):
    session_days = [(1, 1), (1, 2), (2, 8), (3, 9), (4, 36), (5, 37)]
    hits = [
        make_timed_hit("A", session_id, february_timestamp(day))
        for session_id, day in session_days
    ]
    rows = collect_sorted_tuples(
        delivery.rolling_sessions(spark, warehouse(spark, campaign_hits=hits))
    )
    expected = [(1, 1, 1), (1, 1, 1), (1, 2, 2), (1, 2, 3), (1, 1, 4), (1, 2, 4)]
    assert [row[2:] for row in rows] == expected


def test_anomalies_are_flagged_only_beyond_four_deviations(spark):
    session_counts = {
        "at edge": (16, 0),
        "dropped": (17, 0),
        "new": (0, 4),
        "spiked": (0, 5),
    }
    hits = [
        make_timed_hit(name, session_id, february_timestamp(15 - 7 * weeks_ago))
        for name, (baseline, latest) in session_counts.items()
        for weeks_ago in range(6)
        for session_id in range(baseline if weeks_ago else latest)
    ]
    result_df = delivery.delivery_anomalies(spark, warehouse(spark, campaign_hits=hits))
    assert collect_sorted_tuples(
        result_df.filter("hit_date = '2024-02-15'").drop("hit_date")
    ) == [
        ("dropped", 0, 17, "drop"),
        ("spiked", 5, 0, "spike"),
    ]


@pytest.mark.parametrize(
    "job, columns",
    [
        (steps.sort_by_campaign, ["campaign", "monitor_name"]),
        (steps.sort_by_completion, ["contract_pct", "campaign"]),
        (steps.sort_by_category, ["category", "campaign"]),
    ],
)
def test_sort_steps_order_rows_with_nulls_last(spark, sample, job, columns):
    def sort_key(value):
        return value is None, -value if isinstance(value, float) else value

    rows = collect_tuples(job(spark, sample).toArrow().select(columns))
    comparable_rows = [
        row for row in rows if row[columns.index("campaign")] is not None and row[1]
    ]
    assert len(set(comparable_rows)) > 100
    assert comparable_rows == sorted(
        comparable_rows, key=lambda row: list(map(sort_key, row))
    )
