"""Tests for task size and shuffle volume when tables are too large to broadcast."""

import pytest

from pacekeeper.cluster import joins, tasks
from pacekeeper.cluster.scratch import materialized
from pacekeeper.plans import (
    audiences,
    audits,
    delivery,
    estimates,
    steps,
    streams,
    streams_sql,
    upkeep,
)
from tests.support import (
    assert_same_rows,
    forecast,
    metered,
    sql,
    collect_tuples,
    warehouse,
)

NUM_HITS = 40_000


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def small_tasks_session(session, monkeypatch):
    """Return a session with the target task size scaled down to the test data.

    It defaults to two partitions, so a job that does not resize its tasks gets half the log in each.
    """
    monkeypatch.setattr(tasks, "TASK_BYTES", 64 << 10)
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.files.minPartitionNum", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


def make_tables_with_hit_log(session, **column_exprs):
    """Build tables with a synthetic hit log for 20 campaigns.

    Keyword arguments override hit log columns with SQL expressions over the row number ``id``.
    """
    column_exprs = {
        "campaign": "string(id % 20)",
        "session_key": "id",
        "datekey": "int(20240201 + id % 9)",
        "member_id": "id div 3",
        "stream_name": "'intake'",
        "hit_ts": "timestamp_ntz '2024-02-01' + make_dt_interval(0, 0, 0, id)",
        "loaded_ts": "timestamp_ntz '2024-02-10'",
    } | column_exprs
    hits_df = session.range(0, NUM_HITS, numPartitions=16)
    hits_df = hits_df.selectExpr(
        *(f"{expr} as {name}" for name, expr in column_exprs.items())
    )
    forecasts = [forecast(str(n), condition_category=str(n % 4)) for n in range(20)]
    tables = warehouse(session, monitor_output=forecasts)
    return tables.with_tables(campaign_hits=materialized(hits_df))


def run_with_metrics(job, tables):
    """Run a job and return its rows and Spark execution metrics."""
    with metered(tables.spark) as metrics:
        rows = collect_tuples(job(tables.spark, tables))
    return rows, metrics


@pytest.mark.parametrize("words, most", [(1, 10_001), (1 << 20, 1100)])
def test_bloom_prefilter_splits_rows_without_false_negatives(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(10_001).selectExpr("nullif(id, 10000) as key")
    keys_df = df.filter("key is null or key % 10 = 0")
    matched, unmatched = (
        collect_tuples(joins.bloom_prefilter(df, keys_df, keep))
        for keep in (True, False)
    )
    assert set(collect_tuples(keys_df)) <= set(matched) and len(matched) <= most
    assert len(matched) + len(unmatched) == len({*matched, *unmatched}) == 10_001


def test_session_counts_for_skewed_campaign_are_spread_across_tasks(session):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows, metrics = run_with_metrics(
        delivery.campaign_session_counts,
        make_tables_with_hit_log(session, campaign="'0'"),
    )
    assert rows == [("0", NUM_HITS, NUM_HITS)] and metrics.most_in_a_task < NUM_HITS / 4


@pytest.mark.parametrize("job", [steps.lifetime_sessions, steps.monthly_sessions])
def test_single_count_for_skewed_campaign_is_spread_across_tasks(session, job):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows, metrics = run_with_metrics(
        job, make_tables_with_hit_log(session, campaign="'0'")
    )
    assert rows == [("0", NUM_HITS)] and metrics.most_in_a_task < NUM_HITS / 4


@pytest.mark.parametrize(
    "job",
    [steps.lifetime_sessions, steps.monthly_sessions, delivery.campaign_session_counts],
)
def test_session_counts_on_large_log_use_small_tasks(small_tasks_session, job):
    rows, metrics = run_with_metrics(job, make_tables_with_hit_log(small_tasks_session))
    assert sorted(row[:2] for row in rows) == sorted(
        (str(n), NUM_HITS // 20) for n in range(20)
    )
    assert metrics.most_in_a_task < NUM_HITS / 4


def test_session_counts_on_small_log_are_not_materialized(session):
    tables = make_tables_with_hit_log(session)
    with metered(session) as metrics:
        steps.lifetime_sessions(session, tables)
    assert metrics.plans == []


def test_small_tasks_keeps_lower_settings_and_restores_session_conf(session):
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    original_conf = session.conf.getAll
    with pytest.raises(KeyError), tasks.small_tasks(session.range(1 << 30)):
        assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
        assert len(session.conf.getAll.items() - original_conf.items()) == 2
        raise KeyError
    assert session.conf.getAll == original_conf


def test_member_visits_shuffle_volume_is_bounded(session):
    rows, metrics = run_with_metrics(
        streams.stream_member_visits, make_tables_with_hit_log(session)
    )
    assert len(rows) == NUM_HITS // 3 + 1 and metrics.shuffled_rows < 4 * NUM_HITS


def test_activity_is_not_rescanned_for_start_time_or_skewed_members(session):
    # The replay scans the log three times. The other reads reopen, build and return the visits.
    tables = make_tables_with_hit_log(session, member_id="id")
    rows, metrics = run_with_metrics(streams.stream_member_visits, tables)
    assert len(rows) == NUM_HITS and metrics.rows_read <= 6 * NUM_HITS


@pytest.mark.parametrize("copies", [0, 30, 5000])
def test_max_rows_per_key_is_a_tight_upper_bound(spark, copies):
    df = spark.range(200_000).selectExpr(f"if(id < {copies}, 0, id) as key")
    upper_bound = df.agg(joins.max_rows_per_key("key")).first()[0]
    assert max(copies, 1) <= upper_bound <= copies + 100


def test_skewed_member_is_spread_across_tasks(session, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 1000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows, metrics = run_with_metrics(
        streams.stream_member_visits, make_tables_with_hit_log(session, member_id="1L")
    )
    assert [row[3:] for row in rows] == [
        (NUM_HITS, NUM_HITS, 20)
    ] and metrics.most_in_a_task < NUM_HITS / 4


@pytest.mark.parametrize("few", [0, 4])
def test_skew_handling_does_not_change_member_visits(spark, awkward, monkeypatch, few):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", few)
    visits_df = streams.stream_member_visits(spark, awkward, batches=3)
    assert_same_rows(visits_df, sql(awkward, streams_sql.STREAM_MEMBER_VISITS))


def test_sketches_for_many_campaigns_use_small_tasks(small_tasks_session):
    tables = make_tables_with_hit_log(small_tasks_session, campaign="string(id)")
    rows, metrics = run_with_metrics(estimates.approx_campaign_sessions, tables)
    assert len(rows) == 20 and metrics.most_in_a_task < NUM_HITS / 4


def test_rolling_sessions_use_small_tasks(small_tasks_session):
    _, metrics = run_with_metrics(
        delivery.rolling_sessions, make_tables_with_hit_log(small_tasks_session)
    )
    assert metrics.most_in_a_task < NUM_HITS / 4


def test_delivery_by_state_uses_small_tasks(small_tasks_session):
    _, metrics = run_with_metrics(
        audiences.delivery_by_state, make_tables_with_hit_log(small_tasks_session)
    )
    assert metrics.most_in_a_task < NUM_HITS / 2


def test_category_suggestions_do_not_shuffle_evidence_per_category(spark, monkeypatch):
    forecasts = [forecast(str(n), condition_category=str(n % 200)) for n in range(4000)]
    hit_tables = make_tables_with_hit_log(
        spark, campaign="string(id div 10)", member_id="pmod(hash(id), 100L)"
    )
    tables = warehouse(spark, monitor_output=forecasts)
    tables = tables.with_tables(campaign_hits=hit_tables.campaign_hits)
    rows, metrics = run_with_metrics(audits.category_suggestions, tables)
    assert len(rows) == 4000 and metrics.shuffled_rows < 6 * NUM_HITS
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)
    assert sorted(collect_tuples(audits.category_suggestions(spark, tables))) == sorted(
        rows
    )


def test_hits_of_non_control_members_are_not_shuffled(session):
    tables = make_tables_with_hit_log(
        session, campaign="if(id % 300 = 2, 'A Survey Control', 'A')"
    )
    rows, metrics = run_with_metrics(streams.stream_control_exposure, tables)
    assert (
        len(rows) == 2 * len(range(2, NUM_HITS, 300))
        and metrics.shuffled_rows < NUM_HITS / 4
    )


def test_proposal_history_backfill_uses_small_tasks(small_tasks_session):
    _, metrics = run_with_metrics(
        upkeep.proposal_history_backfill, make_tables_with_hit_log(small_tasks_session)
    )
    assert metrics.most_in_a_task < NUM_HITS / 4


def test_audience_expansion_uses_small_tasks(small_tasks_session, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_PARTITIONS", 16)
    small_tasks_session.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    tables = make_tables_with_hit_log(
        small_tasks_session, campaign="string(if(id < 60, 0, id div 10))"
    )
    rows, metrics = run_with_metrics(audiences.audience_expansion, tables)
    assert len(rows) == 10 and metrics.most_in_a_task < NUM_HITS / 6


def test_ledger_upsert_uses_small_tasks(small_tasks_session):
    loaded_ts_expr = "timestamp_ntz '2024-02-10' + make_ym_interval(0, int(id % 2))"
    tables = make_tables_with_hit_log(small_tasks_session, loaded_ts=loaded_ts_expr)
    rows, metrics = run_with_metrics(upkeep.session_ledger_upsert, tables)
    assert len(rows) == NUM_HITS and metrics.most_in_a_task < NUM_HITS / 4


def test_deduplication_does_not_reshuffle_all_hits(session):
    wide_string_expr = (
        "concat_ws('', transform(sequence(1, 8), n -> sha2(string(id * 8 + n), 256)))"
    )
    tables = make_tables_with_hit_log(session, stream_name=wide_string_expr)
    hits_df = tables.campaign_hits.union(
        tables.campaign_hits.filter("session_key < 100")
    )
    rows, metrics = run_with_metrics(
        upkeep.hit_log_ingest, tables.with_tables(campaign_hits=hits_df)
    )
    assert sorted(row[1:3] for row in rows) == [("accepted", NUM_HITS), ("repeat", 100)]
    assert metrics.shuffled_bytes < 3 * 512 * NUM_HITS


def test_initial_load_scans_input_three_times_and_output_twice(session):
    rows, metrics = run_with_metrics(
        upkeep.hit_log_ingest, make_tables_with_hit_log(session, datekey="int(id % 99)")
    )
    assert [row[1:3] for row in rows] == [
        ("bad_date", NUM_HITS)
    ] and metrics.rows_read <= 4 * NUM_HITS
    tables = make_tables_with_hit_log(session)
    hits_df = materialized(
        tables.campaign_hits.union(tables.campaign_hits.filter("session_key < 100"))
    )
    rows, metrics = run_with_metrics(
        upkeep.hit_log_ingest, tables.with_tables(campaign_hits=hits_df)
    )
    assert sorted(row[1:3] for row in rows) == [("accepted", NUM_HITS), ("repeat", 100)]
    assert metrics.rows_read <= 5 * (NUM_HITS + 100)


def test_invalid_hits_do_not_saturate_deduplication_bloom_filter(session):
    rows, metrics = run_with_metrics(
        upkeep.hit_log_ingest, make_tables_with_hit_log(session, campaign="' '")
    )
    assert [row[1:3] for row in rows] == [("no_campaign", NUM_HITS)]
    assert metrics.shuffled_rows < 3.1 * NUM_HITS
