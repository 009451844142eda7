"""Tests for the scan and shuffle costs of jobs as tables and stored state grow."""

from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from pacekeeper.cluster import joins
from pacekeeper.cluster.scratch import materialized
from pacekeeper.functions.dates import Period
from pacekeeper.operators.geo_cells import (
    AudienceCells,
    build_candidate_pairs,
    with_code_counts,
)
from pacekeeper.operators.similar_audiences import find_candidate_pairs
from pacekeeper.plans import audiences, geo, reports, throttles
from pacekeeper.stores.session_ledger import SessionLedger
from pacekeeper.streaming.control_exposure import ControlExposure
from pacekeeper.streaming.inputs import read_table_stream
from pacekeeper.streaming.member_visits import MemberVisits
from pacekeeper.streaming.target_alerts import TargetAlerts
from tests.support import forecast, make_hit, metered, table, collect_tuples, warehouse


@pytest.mark.parametrize(
    "job, scans",
    [
        (audiences.campaign_overlap, 1),
        (throttles.throttle_compliance, 2),
        (reports.quick_guide, 1),
    ],
)
def test_skew_detection_does_not_rescan_hit_log(spark, sample, job, scans):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with metered(spark) as metrics:
        job(session, sample).toArrow()
    assert len(metrics.scans_of("campaign_hits.parquet")) == scans


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
@pytest.mark.parametrize(
    "terms, forecasts, makers",
    [(1000, 1, 0), (30, 1000, 1), (1, 1000, 1000)],
    ids=["contracts by targets", "totals by forecasts", "forecasts by manufacturers"],
)
def test_skewed_join_fanout_is_spread_across_tasks(
    spark, threshold, terms, forecasts, makers
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    goals = [
        {"total_engagements": n + 1, "delivery_target": n + 1} for n in range(terms)
    ]
    label = {"campaign": "A", "label_category": "Manufacturer"}
    tables = warehouse(
        session,
        campaign_hits=[make_hit("A", 1, 20240201)],
        monitor_output=[forecast("A", monitor_name="other", **goal) for goal in goals]
        + [forecast("A", notes=str(n), **goals[0]) for n in range(forecasts)],
        campaign_labels=[{**label, "label_name": str(n)} for n in range(makers)],
        campaign_notes=[{"campaign": "A", "note": "watch"}],
        maxed_out=[{"campaign": "A"}],
    )
    guide_df = reports.quick_guide(session, tables, date(2024, 2, 1))
    expected_rows = terms**2 * forecasts * max(makers, 1)
    with metered(spark) as metrics:
        file_counts_df = materialized(guide_df).groupBy("_metadata.file_name").count()
    file_rows = [count for _, count in collect_tuples(file_counts_df)]
    assert (
        sum(file_rows) == expected_rows
        and max(*file_rows, metrics.most_in_a_task) < 0.3 * expected_rows
    )


@pytest.mark.parametrize(
    "job, varying",
    [
        (reports.monitoring_table, "delivered_engagements"),
        (reports.campaign_totals, "total_engagements"),
        (reports.quick_guide, "delivered_engagements"),
    ],
)
def test_skewed_forecasts_are_spread_across_tasks_in_every_stage(
    spark, monkeypatch, job, varying
):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 500)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tables = warehouse(
        session,
        campaign_hits=[make_hit("A", 1, 20240201)],
        custom_targets=[{"campaign": "A", "custom_target": 5}],
        excluded_campaigns=[{"campaign": "B"}],
    )
    literal_cols = {name: F.lit(value) for name, value in forecast("A").items()}
    skewed_df = (
        session.range(0, 20_000, numPartitions=8)
        .toDF(varying)
        .withColumns(literal_cols)
    )
    forecasts_df = materialized(
        tables.monitor_output.unionByName(skewed_df, allowMissingColumns=True)
    )
    with metered(spark) as metrics:
        result_df = materialized(
            job(session, tables.with_tables(monitor_output=forecasts_df))
        )
    assert result_df.count() == 20_000 and metrics.most_in_a_task < 8000


def test_quick_guide_materializes_large_forecasts_once_for_all_joins(spark, sample):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    input_files = reports.quick_guide(session, sample).inputFiles()
    assert not any("monitor_output.parquet" in file for file in input_files)


def test_geo_list_reach_scans_audience_once(spark, sample):
    with metered(spark) as metrics:
        geo.geo_list_reach(spark, sample).toArrow()
    assert len(metrics.scans_of("audience.parquet")) == 1


def test_ledger_pushes_down_loaded_ts_filter(spark, sample_tables, folder):
    ledger = SessionLedger(folder)
    hits_df = sample_tables.campaign_hits
    ledger.apply(
        table(
            spark,
            "campaign_hits",
            [make_hit("A", 1, None, loaded_ts=datetime(2024, 4, 9))],
        )
    )
    with metered(spark) as metrics:
        ledger.apply(hits_df, recount=False)
    (scan,) = metrics.scans_of("campaign_hits.parquet")
    assert "GreaterThan(loaded_ts,2024-04-09" in scan


def test_members_shared_by_all_campaigns_add_few_candidate_pairs(spark):
    members_df = spark.range(20_020).selectExpr(
        "string(id div 20) as campaign",
        "if(id % 20 < 3, id % 20, id % 20000) as member_id",
    )
    candidates = collect_tuples(find_candidate_pairs(members_df, Fraction(3, 10)))
    assert ("0", 20, "1000", 20) in candidates and len(candidates) < 500


def test_multi_address_members_add_few_cells_per_list(spark):
    def zip_code_expr(salt):
        return f"lpad(string(pmod(hash(id, {salt}), 2000)), 5, '0')"

    audience_df = spark.range(80_000).selectExpr(
        "id div 2 as member_id", f"'Town, NY, ' || {zip_code_expr(1)} as city_state_zip"
    )
    codes_df = (
        spark.range(1000)
        .selectExpr("id div 5 as list_id", f"{zip_code_expr(2)} as code")
        .distinct()
    )
    assert AudienceCells.of(audience_df).counted_by(codes_df, "list_id").count() < 1100


def test_single_state_list_matches_no_cross_state_cells(spark):
    def state_expr(index_expr):
        return f"char(65 + pmod({index_expr}, 20)) || 'X'"

    audience_df = spark.range(4000).selectExpr(
        "id div 2 as member_id",
        f"'Town, ' || {state_expr('hash(id)')} as city_state_zip",
    )
    codes_df = spark.range(100).selectExpr(
        "id as list_id", f"{state_expr('id')} as code"
    )
    assert AudienceCells.of(audience_df).counted_by(codes_df, "list_id").count() == 100


def test_candidate_code_pairs_scale_linearly_with_lists_and_moves(spark):
    def count_candidates(scale):
        codes_df = spark.range(1000 * scale).selectExpr(
            "id div 5 list_id", "string(id % 300) code"
        )
        moves_df = spark.range(3000 * scale).selectExpr(
            "string(id % 300)", "string(id div 300)"
        )
        list_codes_df, moves_df = with_code_counts(codes_df, "list_id"), moves_df.toDF(
            "code", "partner"
        )
        return sum(
            df.count()
            for df in build_candidate_pairs(list_codes_df, moves_df, "list_id")
        )

    # Naively joining each list to every move from its codes would give 10,000 and 1,000,000 pairs.
    assert (count_candidates(1), count_candidates(10)) == (4000, 40_000)


@pytest.mark.parametrize("kind", [ControlExposure, MemberVisits, TargetAlerts])
def test_small_batch_shuffles_few_rows_despite_large_state(
    spark, folder, tmp_path, kind
):
    start = datetime(2024, 2, 1)
    landing_dir = str(tmp_path / "landing")
    history_df = spark.range(20_000).selectExpr(
        "string(id % 4 div 2) || if(id % 2 = 0, '', ' Survey Control') as campaign",
        "id as session_key",
        "20240201 as datekey",
        "id div 4 as member_id",
        f"timestamp_ntz '{start}' + make_dt_interval(0, 0, int(id)) as hit_ts",
        "hit_ts as loaded_ts",
    )
    targets_df = materialized(
        history_df.select("campaign", F.lit(10**6).alias("target")).distinct()
    )
    job_args = {ControlExposure: [35], MemberVisits: [30]}
    job = kind(
        folder, *job_args.get(kind, [targets_df, Period.month_of(date(2024, 2, 1))])
    )

    def ingest_batch(hits_df):
        hits_df.coalesce(1).write.mode("append").parquet(landing_dir)
        job.catch_up(
            read_table_stream(spark, landing_dir, "campaign_hits", files_per_batch=1)
        )

    ingest_batch(
        warehouse(spark).campaign_hits.unionByName(history_df, allowMissingColumns=True)
    )
    late_hits = [
        make_hit("0", -n, 20240201, member_id=n, hit_ts=start + timedelta(n))
        for n in (1, 13)
    ]
    with metered(spark) as metrics:
        ingest_batch(table(spark, "campaign_hits", late_hits))
    assert 0 < metrics.shuffled_rows < 100
