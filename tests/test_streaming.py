"""Tests for streaming jobs with restarts, late data and out-of-order arrival."""

from datetime import date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pacekeeper.functions.dates import Period
from pacekeeper.plans import streams, streams_sql
from pacekeeper.sources.schemas import TABLES, SchemaMismatch
from pacekeeper.streaming.category_windows import CategoryWindows
from pacekeeper.streaming.control_exposure import ControlExposure
from pacekeeper.streaming.feeds import BillableSessions, GeoRuleFeed, LatestForecasts
from pacekeeper.streaming.inputs import read_table_stream
from pacekeeper.streaming.job import STATE_STORE_CONF
from pacekeeper.streaming.member_visits import MemberVisits
from pacekeeper.streaming.progress import LiveQuickGuide
from pacekeeper.streaming.target_alerts import TargetAlerts
from tests.support import (
    AGE,
    make_arrow_table,
    assert_same_rows,
    forecast,
    make_df,
    make_hit,
    collect_sorted_tuples,
    sql,
    stop_before_publishing,
    table,
    collect_tuples,
    warehouse,
)

FEBRUARY = Period.month_of(date(2024, 2, 1))


def timestamp_at_minute(minute):
    return datetime(2024, 2, 1) + timedelta(minutes=minute)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a new landing file, reruns a job and returns its result."""
    landing_dir = tmp_path / "landing"
    file_ids = count()
    landing_dir.mkdir()

    def write_and_process(job, *rows, name="campaign_hits"):
        pq.write_table(
            make_arrow_table(TABLES[name], rows),
            landing_dir / f"{next(file_ids)}.parquet",
        )
        return job.catch_up(
            read_table_stream(spark, str(landing_dir), name, files_per_batch=1)
        )

    return write_and_process


@pytest.mark.parametrize(
    "job, stored",
    [
        (streams.stream_quick_guide, "guide"),
        (streams.stream_pacing_progress, "counts"),
        (streams.stream_target_alerts, "alerts"),
        (streams.stream_billable_sessions, "feed"),
        (streams.stream_category_windows, "windows"),
        (streams.stream_member_visits, "visits"),
        (streams.stream_control_exposure, "pairs"),
        (streams.stream_monitor_upsert, "latest"),
    ],
)
def test_job_recovers_from_failure_in_second_batch(spark, awkward, folder, job, stored):
    with stop_before_publishing(f"{stored}/commit=0000000002"):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(spark, awkward, folder.path, batches=3)
    result = job(spark, awkward, folder.path, batches=3)
    assert len((folder / stored).names()) == 3
    assert_same_rows(result, sql(awkward, getattr(streams_sql, job.__name__.upper())))


def test_live_guide_proposes_pause_once_target_is_reached(spark, folder, deliver):
    row = forecast("A", delivery_target=2, projected_over_under_budget=1.2)
    tables = warehouse(spark, monitor_output=[row | {"datediffs": f"{AGE}%100 > 20"}])
    job = LiveQuickGuide(folder, tables, FEBRUARY)

    def process_hits(*hits):
        return collect_tuples(
            deliver(job, *hits).select("mtd_pct", "proposed_datediff")
        )

    assert process_hits(make_hit("A", None, 20240201), make_hit("A", 1, 20240131)) == [
        (0, 31.3)
    ]
    assert process_hits(make_hit("A", 1, 20240201), make_hit("A", 1, 20240202)) == [
        (50, 31.3)
    ]
    assert process_hits(make_hit("A", 1, 20240203), make_hit("A", 2, 20240229)) == [
        (100, 999)
    ]


def test_rejects_saved_state_from_different_month(spark, folder):
    LiveQuickGuide(folder, warehouse(spark), FEBRUARY)
    with pytest.raises(FileExistsError, match="2024-02-01 to 2024-02-29"):
        LiveQuickGuide(folder, warehouse(spark), Period.month_of(date(2024, 3, 1)))


def test_stream_rejects_files_with_wrong_schema(spark, folder):
    spark.range(1).write.parquet(folder.path)
    with pytest.raises(SchemaMismatch, match="list_id is missing"):
        read_table_stream(spark, folder.path, "geo_lists", files_per_batch=1)


def test_alert_fires_immediately_and_is_backdated_by_late_data(spark, folder, deliver):
    job = TargetAlerts(
        folder, make_df(spark, "campaign string, target bigint", [("A", 2)]), FEBRUARY
    )

    def process_loads(*loads):
        hits = [
            make_hit("A", session_key, 20240201, loaded_ts=timestamp_at_minute(minute))
            for session_key, minute in loads
        ]
        return collect_tuples(
            deliver(job, *hits).select("reached_ts", "sessions_at_alert")
        )

    assert process_loads((1, 10), (1, 20)) == []
    assert process_loads((2, 30), (3, 30), (4, 40)) == [(timestamp_at_minute(30), 3)]
    assert process_loads((4, 5), (5, 50)) == [(timestamp_at_minute(10), 2)]


def test_late_hit_merges_two_visits(folder, deliver):
    job = MemberVisits(folder, pause_minutes=30)

    def process_hits_at(*minutes):
        hits = [
            make_hit(
                "A",
                minute // 500,
                None,
                member_id=1,
                hit_ts=timestamp_at_minute(minute),
            )
            for minute in minutes
        ]
        return collect_sorted_tuples(deliver(job, *hits).drop("member_id", "campaigns"))

    first_visit = (timestamp_at_minute(0), timestamp_at_minute(0), 1, 1)
    assert process_hits_at(0, 440, 470, 530) == [
        first_visit,
        (timestamp_at_minute(440), timestamp_at_minute(470), 2, 1),
        (timestamp_at_minute(530), timestamp_at_minute(530), 1, 1),
    ]
    assert process_hits_at(500) == [
        first_visit,
        (timestamp_at_minute(440), timestamp_at_minute(530), 4, 2),
    ]
    assert process_hits_at(410, 560) == [
        first_visit,
        (timestamp_at_minute(410), timestamp_at_minute(560), 6, 2),
    ]


def test_visits_handle_empty_batches_invalid_hits_and_duplicates(folder, deliver):
    job = MemberVisits(folder, pause_minutes=30)
    invalid_hits = [
        make_hit("A", 1, None, member_id=1),
        make_hit("A", 1, None, hit_ts=timestamp_at_minute(0)),
    ]
    null_campaign_hit = make_hit(
        None, None, None, member_id=1, hit_ts=timestamp_at_minute(0)
    )
    assert collect_tuples(deliver(job)) == []
    assert collect_tuples(deliver(job, null_campaign_hit, null_campaign_hit)) == [
        (1, timestamp_at_minute(0), timestamp_at_minute(0), 2, 0, 0)
    ]
    assert collect_tuples(deliver(job, *invalid_hits)) == [
        (1, timestamp_at_minute(0), timestamp_at_minute(0), 2, 0, 0)
    ]
    assert collect_tuples(deliver(job, null_campaign_hit)) == [
        (1, timestamp_at_minute(0), timestamp_at_minute(0), 3, 0, 0)
    ]


def test_exposure_is_matched_once_regardless_of_arrival_order(folder, deliver):
    job = ControlExposure(folder, days=1)
    control_hit = make_hit(
        "A Survey Control", 1, None, member_id=1, hit_ts=timestamp_at_minute(1440)
    )
    exposure_hits = [
        make_hit("A", 1, None, member_id=1, hit_ts=timestamp_at_minute(minute))
        for minute in (-1, 0, 1440, 1441)
    ]
    assert collect_tuples(deliver(job, control_hit)) == []
    deliver(job, *exposure_hits)
    pairs_df = deliver(job, control_hit, *exposure_hits)
    assert collect_sorted_tuples(pairs_df.select("exposure_ts")) == [
        (timestamp_at_minute(0),),
        (timestamp_at_minute(1440),),
    ]


def test_billing_deduplicates_sessions_per_month_and_quarantines_invalid_hits(
    spark, folder, deliver
):
    job = BillableSessions(folder)
    deliver(job, make_hit("A", 1, 20240131), make_hit("A", 1, 20240230))
    feed_df = deliver(
        job,
        make_hit("A", 1, 20240101),
        make_hit("A", 1, 20240201),
        make_hit(None, 2, None),
    )
    assert collect_sorted_tuples(feed_df) == [("A", 1, 202401), ("A", 1, 202402)]
    assert collect_sorted_tuples(job.quarantine().select("session_key")) == [(1,), (2,)]
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_CONF)


def test_running_job_processes_new_files(spark, folder, tmp_path):
    landing_dir = tmp_path / "landing"
    job = BillableSessions(folder)
    landing_dir.mkdir()
    stream_df = read_table_stream(
        spark, str(landing_dir), "campaign_hits", files_per_batch=1
    )
    feed_query, quarantine_query = job.start(stream_df, processingTime="1 second")
    try:
        for session_keys in ([1, 2], [2, 3]):
            hits_df = table(
                spark,
                "campaign_hits",
                [make_hit("A", key, 20240201) for key in session_keys],
            )
            hits_df.coalesce(1).write.mode("append").parquet(str(landing_dir))
            feed_query.processAllAvailable()
            assert job.read().count() == max(session_keys)
    finally:
        feed_query.stop()
        quarantine_query.stop()


def test_correction_for_older_date_does_not_overwrite_latest_forecast(folder, deliver):
    def make_snapshot(snapshot_id, day, campaign="A"):
        key = {"campaign": campaign, "monitor_name": "any"}
        return {**key, "snapshot_id": snapshot_id, "snapshot_date": date(2024, 2, day)}

    job = LatestForecasts(folder)
    deliver(job, make_snapshot(1, 12), name="monitor_history")
    latest_df = deliver(
        job, make_snapshot(2, 5), make_snapshot(3, 19, None), name="monitor_history"
    )
    assert collect_tuples(latest_df.select("snapshot_id")) == [(1,)]
    assert collect_tuples(job.quarantine().select("snapshot_id")) == [(3,)]


def test_each_geo_list_is_processed_once(folder, deliver):
    job = GeoRuleFeed(folder)
    deliver(job, {"list_id": 1, "raw": "N/A"}, name="geo_lists")
    rules_df = deliver(job, {"list_id": 2, "raw": "NY,NY"}, name="geo_lists")
    assert collect_sorted_tuples(rules_df.drop("rule", "message")) == [
        (1, False, 1),
        (2, True, 2),
    ]


def test_replay_handles_appended_and_overwritten_source_table(
    spark, awkward, folder, tmp_path
):
    def write_and_replay(df, num_files, mode):
        df.repartition(num_files).write.parquet(f"{tmp_path}/geo_lists.parquet", mode)
        return streams.stream_geo_rules(spark, str(tmp_path), folder.path, batches=3)

    geo_lists_df = spark.read.parquet(f"{awkward}/geo_lists.parquet")
    write_and_replay(geo_lists_df.filter("pmod(list_id, 3) = 0"), 6, "error")
    assert (folder / "_progress/rules/commits").names() == ["0", "1", "2"]
    rules_df = write_and_replay(
        geo_lists_df.filter("pmod(list_id, 3) = 1"), 1, "append"
    )
    assert rules_df.count() == geo_lists_df.filter("pmod(list_id, 3) < 2").count()
    assert_same_rows(
        write_and_replay(geo_lists_df, 4, "overwrite"),
        sql(awkward, streams_sql.STREAM_GEO_RULES),
    )


@pytest.mark.parametrize("length", [1, 10, 130])
def test_session_is_counted_once_per_window_without_state_store(
    spark, folder, deliver, length
):
    categories_df = make_df(spark, "campaign string, category string", [("A", "C")])
    job, hit_hours = CategoryWindows(folder, categories_df, length), []
    for batch in [0, 61, 200], [5, 61, 62, 124, -500_000]:
        windows_df = deliver(
            job,
            *(
                make_hit("A", 1, None, hit_ts=timestamp_at_minute(60 * hour))
                for hour in batch
            ),
        )
        hit_hours += batch
    window_starts = [hour - offset for hour in hit_hours for offset in range(length)]
    expected = [
        ("C", timestamp_at_minute(60 * start), window_starts.count(start), 1)
        for start in sorted(set(window_starts))
    ]
    assert collect_sorted_tuples(windows_df) == expected
    assert not (folder / "_progress/main/state").exists()
