"""Tests for persisted tables across incremental loads, reruns and interrupted jobs."""

from datetime import date, datetime
from pathlib import Path

import pytest

from pacekeeper.plans import upkeep, upkeep_sql
from pacekeeper.stores.hit_store import HitStore
from pacekeeper.stores.rule_history import RuleHistory
from pacekeeper.stores.session_ledger import SessionLedger
from tests.support import (
    AGE,
    Stopped,
    assert_same_rows,
    forecast,
    make_hit,
    collect_sorted_tuples,
    sql,
    stop_before_publishing,
    table,
    collect_tuples,
    warehouse,
)


def make_change(change_id, campaign, day, setting, new_value):
    row = {
        "change_id": change_id,
        "campaign": campaign,
        "changed_ts": datetime(2024, 2, day),
    }
    return {**row, "setting": setting, "new_value": new_value}


@pytest.mark.parametrize(
    "job, stop_at",
    [
        (upkeep.hit_log_ingest, "quarantine/commit=0000000001"),
        (upkeep.session_ledger_upsert, "_202401"),
        (upkeep.custom_targets_merge, "targets/commit=0000000001"),
        (upkeep.throttle_rule_history, "versions/commit=0000000002"),
        (upkeep.monthly_delivery_backfill, "month_key=202401"),
    ],
)
def test_interrupted_job_resumes_and_rerun_is_idempotent(
    spark, awkward, folder, job, stop_at
):
    with stop_before_publishing(stop_at), pytest.raises(Stopped):
        job(spark, awkward, folder.path)
    files_before_resume = set(Path(folder.path).rglob("*.parquet"))
    job(spark, awkward, folder.path)
    files_after_resume = set(Path(folder.path).rglob("*.parquet"))
    assert files_before_resume and files_before_resume < files_after_resume

    result_df = job(spark, awkward, folder.path)
    assert set(Path(folder.path).rglob("*.parquet")) == files_after_resume
    assert_same_rows(result_df, sql(awkward, getattr(upkeep_sql, job.__name__.upper())))


def test_ingest_deduplicates_hits_across_loads(spark, folder):
    store = HitStore(folder)
    later_ts = datetime(2024, 3, 1)
    store.ingest(
        "first", table(spark, "campaign_hits", [make_hit("A", None, 20240201)] * 2)
    )
    second_load = [
        make_hit("A", None, 20240201, loaded_ts=later_ts),
        make_hit("A", 1, 20240202),
        make_hit(" ", 1, 0),
    ]
    store.ingest("second", table(spark, "campaign_hits", second_load))
    assert collect_sorted_tuples(store.summary().drop("sessions")) == [
        (date(2024, 2, 1), "accepted", 2),
        (date(2024, 2, 1), "no_campaign", 1),
        (date(2024, 2, 1), "repeat", 1),
        (date(2024, 3, 1), "repeat", 1),
    ]
    partitions = {Path(file).parent.name for file in store.accepted.read().inputFiles()}
    assert partitions == {"datekey=20240201", "datekey=20240202"}


@pytest.mark.parametrize("earlier_loads", [0, 1])
def test_null_invalid_and_duplicate_hits_are_each_stored_once(
    spark, folder, earlier_loads
):
    store = HitStore(folder)
    epoch = datetime(1970, 1, 1)
    later_ts = datetime(2024, 3, 1)
    for load_index in range(earlier_loads):
        store.ingest(f"empty-{load_index}", table(spark, "campaign_hits", []))
    # Hashing skips nulls, so the first two hits have a hash collision.
    accepted = [
        make_hit("A", 7, 20240201, member_id=0),
        make_hit("A", 7, 20240201, hit_ts=epoch),
    ]
    accepted += [
        make_hit("A", None, 20240201),
        make_hit("B", 1, 20240202, loaded_ts=None),
    ]
    rejected = {
        "repeat": [accepted[2] | {"loaded_ts": ts} for ts in (later_ts, later_ts, None)]
        + [accepted[3]],
        "no_campaign": [make_hit(None, None, None, loaded_ts=None)] * 2
        + [make_hit(" ", 1, 20240201)],
        "bad_date": [make_hit("A", 1, 20240230)] * 2 + [make_hit("A", 1, None)],
    }
    store.ingest("odd", table(spark, "campaign_hits", sum(rejected.values(), accepted)))
    assert_same_rows(store.clean_hits(), table(spark, "campaign_hits", accepted))
    for outcome, rows in rejected.items():
        quarantined_df = (
            store.quarantine.read().filter(f"outcome = '{outcome}'").drop("outcome")
        )
        assert_same_rows(quarantined_df, table(spark, "campaign_hits", rows))


def test_late_arriving_hit_updates_ledger_entry_once(spark, folder):
    ledger = SessionLedger(folder)
    later_ts = datetime(2024, 2, 20)
    on_time_hits = [make_hit("A", 1, 20240205), make_hit("A", 9, None)]
    late_hits = [
        make_hit("A", 1, datekey, loaded_ts=later_ts)
        for datekey in (20240131, 20240230)
    ]
    for hits in [on_time_hits, on_time_hits + late_hits, late_hits]:
        ledger.apply(table(spark, "campaign_hits", hits))
    assert [load_id[:6] for load_id in ledger.applied_loads()] == ["202402", "202402"]
    assert collect_sorted_tuples(ledger.read()) == [
        ("A", 1, 3, 20240131, 20240205, later_ts),
        ("A", 9, 1, None, None, datetime(2024, 2, 1)),
    ]


def test_late_arriving_changes_split_and_merge_validity_intervals(spark, folder):
    def merge_changes(*changes):
        rows = [
            make_change(change_id, "A", day, "datediffs", f"{AGE}%100 > {n}")
            for change_id, day, n in changes
        ]
        history.merge(table(spark, "campaign_changes", rows))
        intervals_df = history.read().selectExpr(
            "day(valid_from)", "day(valid_to)", "datediff_value"
        )
        return collect_sorted_tuples(intervals_df)

    history = RuleHistory(folder)
    assert merge_changes((1, 1, 10), (3, 9, 10)) == [(1, None, 10)]
    assert merge_changes((1, 1, 10), (2, 5, 50), (3, 9, 10)) == [
        (1, 5, 10),
        (5, 9, 50),
        (9, None, 10),
    ]
    assert merge_changes((4, 5, 10)) == [(1, None, 10)]


def test_custom_targets_merge_inserts_updates_deletes_and_quarantines(spark, folder):
    new_values = {"new": "7", "changed": "008", "deleted": None, "unreadable": "1,200"}
    tables = warehouse(
        spark,
        custom_targets=[
            {"campaign": name, "custom_target": 1} for name in list(new_values)[1:]
        ],
        campaign_changes=[
            make_change(i, name, 20, "custom_target", new_values[name])
            for i, name in enumerate(new_values)
        ],
    )
    assert collect_sorted_tuples(
        upkeep.custom_targets_merge(spark, tables, folder.path)
    ) == [
        ("changed", 8, 1, "updated"),
        ("new", 7, 0, "inserted"),
        ("unreadable", 1, None, "kept"),
    ]
    quarantined_df = spark.read.parquet(f"{folder.path}/quarantine")
    assert collect_tuples(quarantined_df.select("new_value")) == [("1,200",)]


def test_rebuild_overwrites_only_requested_month_partitions(spark, folder):
    def run_backfill(datekeys, rebuild_months=()):
        hits = [
            make_hit("A", session_id, datekey)
            for session_id, datekey in enumerate(datekeys)
        ]
        tables = warehouse(spark, campaign_hits=hits, monitor_output=[forecast("A")])
        stored_df = upkeep.monthly_delivery_backfill(
            spark, tables, folder.path, rebuild_months
        )
        return dict(collect_tuples(stored_df.select("month_key", "sessions")))

    assert run_backfill([20231201, 20240101, 20240201]) == {
        202312: 1,
        202401: 1,
        202402: 1,
    }
    revised_datekeys = [20240101, 20240102, 20240201, 20240202, 20240301]
    assert run_backfill(revised_datekeys, rebuild_months=[202312, 202402]) == {
        202401: 1,
        202402: 2,
        202403: 1,
    }
