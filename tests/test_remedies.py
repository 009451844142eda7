"""Tests for hit log repair, campaign resumption and geo widening, using hand-computed cases."""

from datetime import datetime

import pytest

from pacekeeper.cli import main
from pacekeeper.functions.geo import CODE_SEPARATOR, RULE_TEMPLATE
from pacekeeper.plans import geo, throttles, upkeep
from pacekeeper.sources.tables import SnapshotTable
from pacekeeper.sources.warehouse import Warehouse
from pacekeeper.stores.repaired_log import RepairedLog
from tests.support import (
    AGE,
    Stopped,
    assert_same_rows,
    forecast,
    make_hit,
    collect_sorted_tuples,
    stop_before_publishing,
    collect_tuples,
    warehouse,
    write_tables,
)


def rule(threshold):
    return f"{AGE}%100 > {threshold}"


def test_log_repair_updates_target_attainment_and_report_totals(
    spark, folder, tmp_path
):
    hit_ts = datetime(2024, 2, 9)
    later_hit_ts = datetime(2024, 2, 12)
    hits = [
        *[make_hit("Heart Health", 1, 20240209)] * 2,
        make_hit("heart  helth", 1, 20240209),
        make_hit("Heart Helth", 2, 20240209),
        make_hit("Heart Helth", 3, 20240230, hit_ts=hit_ts),
        make_hit("Heart Health", 4, 0),
        make_hit("Heart Health", 5, 20240131, hit_ts=hit_ts),
        make_hit("Sleep", 6, 20240209),
        *(make_hit("Sleep", 7, 20240209, hit_ts=ts) for ts in (hit_ts, later_hit_ts)),
    ]
    targets = {"Heart Health": 3, "Sleep": 2, "Idle": 0}
    forecasts = [
        forecast(name, delivery_target=target) for name, target in targets.items()
    ]
    source = write_tables(tmp_path, campaign_hits=hits, monitor_output=forecasts)
    assert collect_sorted_tuples(
        upkeep.hit_log_repair(spark, source, f"{folder.path}/log")
    ) == [
        ("Heart Health", 3, 1, 1, 1, 0, 3, False, True),
        ("Idle", 0, 0, 0, 0, 0, 0, None, None),
        ("Sleep", 2, 2, 0, 0, 1, 1, True, False),
    ]
    cli_args = [
        "--input",
        source,
        "--repaired-log",
        f"{folder.path}/log",
        "--run-time",
        "2024-02-15",
    ]
    assert (
        main(["run", "campaign_totals", *cli_args, "--save", f"{folder.path}/totals"])
        == 0
    )
    totals_df = spark.read.parquet(f"{folder.path}/totals").select(
        "campaign", "monthly_sessions"
    )
    assert collect_sorted_tuples(totals_df) == [("Heart Health", 3), ("Sleep", 1)]


def test_log_repair_stores_rows_exactly_once_across_failures_reruns_and_input_changes(
    spark, awkward, folder
):
    tables = Warehouse.at(spark, awkward)
    log = RepairedLog(folder)
    raw_df = tables.campaign_hits
    with stop_before_publishing("commit="), pytest.raises(Stopped):
        upkeep.hit_log_repair(spark, tables, folder.path)
    with pytest.raises(FileNotFoundError):
        log.hits()
    for hits_df, expected_versions in (
        (raw_df, 1),
        (raw_df, 1),
        (raw_df.filter("session_key < 300"), 2),
        (raw_df, 3),
    ):
        upkeep.hit_log_repair(
            spark, tables.with_tables(campaign_hits=hits_df), folder.path
        )
        assert (
            len(folder.names()) == expected_versions and not log.quarantine().isEmpty()
        )
        original_df = log.hits().union(log.quarantine()).drop("campaign", "datekey")
        original_df = original_df.toDF(
            *(name.removeprefix("original_") for name in original_df.columns)
        )
        assert_same_rows(original_df.select(*raw_df.columns), hits_df)


def test_resumes_only_paused_campaigns_with_prior_rule_and_remaining_sessions(
    spark, folder
):
    rule_histories = {
        "reworded": [rule(999), rule(10), rule(20), rule(999), rule(99), rule(999)],
        "cleared": [rule(30), None, rule(999)],
        "conflicting": [f"{rule(5)} OR {rule(999)}", rule(99)],
        "always paused": [rule(999)],
        "running": [rule(999), rule(5)],
        **dict.fromkeys(
            ["done", "gone", "subscribed", "x Survey Control"], [rule(1), rule(999)]
        ),
    }
    changes = [
        (name, datetime(2024, 2, day), "datediffs", value)
        for name, rules in rule_histories.items()
        for day, value in enumerate(rules, 1)
    ]
    changes += [
        ("gone", datetime(2024, 1, 1), "assignment", value)
        for value in ("x", "unassigned")
    ]
    changes += [("reworded", datetime(2024, 3, 1), "datediffs", rule(0))]
    columns = "change_id", "campaign", "changed_ts", "setting", "new_value"
    tables = warehouse(
        spark,
        campaign_changes=[
            dict(zip(columns, (i, *change))) for i, change in enumerate(changes)
        ],
        monitor_output=[
            forecast(name, total_engagements=len(name) % 7) for name in rule_histories
        ]
        + [forecast("subscribed", subscription_program=" TRUE")],
        campaign_hits=[make_hit("done", session_key, None) for session_key in range(9)]
        + [make_hit("reworded", 1, 20240201, loaded_ts=datetime(2024, 3, 1))],
    )
    assert collect_sorted_tuples(
        throttles.month_start_resume(spark, tables, folder.path)
    ) == [
        ("always paused", datetime(2024, 2, 1), None, None, 6, "review"),
        ("cleared", datetime(2024, 2, 3), None, 0, None, "resume"),
        (
            "conflicting",
            datetime(2024, 2, 2),
            rule_histories["conflicting"][0],
            None,
            4,
            "resume",
        ),
        ("done", datetime(2024, 2, 2), rule(1), 1, 0, "fulfilled"),
        ("gone", datetime(2024, 2, 2), rule(1), 1, 4, "ended"),
        ("reworded", datetime(2024, 2, 4), rule(20), 20, 1, "resume"),
    ]
    change_set_df = (
        SnapshotTable(folder).read().select("campaign", "restored_threshold")
    )
    assert collect_sorted_tuples(change_set_df) == [
        ("cleared", 0),
        ("conflicting", None),
        ("reworded", 20),
    ]


def test_geo_widening_adds_nearest_zip_codes_until_audience_is_large_enough(
    spark, folder
):
    members_by_zip = {
        "00100": [1, 2, 3],
        "00101": [1],
        "00098": [4],
        "00102": [4],
        "00097": [5],
        "00103": [6],
        "00000": [7],
        "99999": [8],
    }
    addresses = [
        (member_id, f"Town, {code}")
        for code, member_ids in members_by_zip.items()
        for member_id in member_ids
    ]
    pacing_ratios = {"some": 0.6867, "all": 0.01, "stateless": 0.5, "on pace": 1.03}
    geo_lists = {
        "some": "NY,00100,00100",
        "all": "99999",
        "stateless": "NY",
        "on pace": "00100",
    }
    tables = warehouse(
        spark,
        audience=[
            {"member_id": member_id, "city_state_zip": address}
            for member_id, address in [*addresses, (9, "Town, NY, 00099")]
        ],
        geo_lists=[
            {"list_id": i, "campaign": name, "raw": geo_lists[name]}
            for i, name in enumerate(geo_lists)
        ],
        monitor_output=[
            forecast(name, projected_over_under_budget=ratio)
            for name, ratio in pacing_ratios.items()
        ],
        campaign_hits=[make_hit(name, 1, 20240201) for name in pacing_ratios],
    )
    result = geo.geo_area_widening(spark, tables, folder.path)
    assert collect_sorted_tuples(result.drop("rule")) == [
        ("all", 1, 103.0, 8, 9),
        ("some", 4, 6.0, 3, 6),
    ]
    stored_df = SnapshotTable(folder).read().filter("campaign = 'some'").select("rule")
    expected_codes = ["00100", "NY", "00098", "00102", "00097"]
    assert collect_tuples(stored_df) == [
        (RULE_TEMPLATE % CODE_SEPARATOR.join(expected_codes),)
    ]
