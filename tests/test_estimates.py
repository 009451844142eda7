"""Tests comparing sketch, sampling and hash-based estimates with exact results."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pacekeeper.plans import estimates
from pacekeeper.plans.common_sql import (
    IS_COUNTABLE,
    DATED_HITS,
    IN_MONTH,
    MANUFACTURERS,
    IS_MONITORED,
)
from tests.support import (
    assert_same_rows,
    forecast,
    collect_sorted_tuples,
    sql,
    collect_tuples,
    warehouse,
)


@pytest.fixture(params=["sample", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


def test_session_estimates_are_exact_for_small_campaigns(spark, source):
    exact_sql = f"""
        SELECT campaign, count(*) AS hit_rows, count(DISTINCT session_key) AS lifetime_estimate,
               count(DISTINCT session_key) FILTER ({IN_MONTH}) AS monthly_estimate
        FROM campaign_hits WHERE {IS_MONITORED} GROUP BY campaign"""
    assert_same_rows(
        estimates.approx_campaign_sessions(spark, source), sql(source, exact_sql)
    )


def test_reach_estimates_are_exact_for_small_manufacturers(spark, source):
    exact_sql = f"""
        SELECT manufacturer, coalesce(month_key::VARCHAR, 'all') AS period,
               count(DISTINCT campaign) AS campaigns, count(DISTINCT member_id) AS members_estimate
        FROM {DATED_HITS} JOIN {MANUFACTURERS} USING (campaign)
        WHERE member_id IS NOT NULL AND manufacturer IS NOT NULL
        GROUP BY manufacturer, ROLLUP (month_key)"""
    assert_same_rows(
        estimates.approx_manufacturer_reach(spark, source), sql(source, exact_sql)
    )


def test_large_estimates_are_within_tolerance_and_ignore_order_and_duplicates(
    spark, folder
):
    tables = warehouse(
        spark,
        monitor_output=[forecast("A")],
        campaign_labels=[
            {"campaign": "A", "label_category": "Manufacturer", "label_name": "M"}
        ],
    )
    hits_df = spark.range(200_000).selectExpr(
        "'A' as campaign",
        "id as session_key",
        "id as member_id",
        "int(20240201 + id % 9) datekey",
    )
    hits_df = tables.campaign_hits.unionByName(hits_df, allowMissingColumns=True)
    unique_tables = tables.with_tables(campaign_hits=hits_df.coalesce(1))
    duplicated_tables = tables.with_tables(
        campaign_hits=hits_df.union(hits_df).repartition(7)
    )

    (estimate,) = collect_tuples(
        estimates.approx_campaign_sessions(spark, unique_tables).drop("hit_rows")
    )
    assert estimate[1:] == pytest.approx((200_000, 200_000), rel=0.03)
    assert collect_tuples(
        estimates.approx_campaign_sessions(spark, duplicated_tables).drop("hit_rows")
    ) == [estimate]

    estimates.approx_manufacturer_reach(spark, duplicated_tables, folder.path)
    stored_reach_df = estimates.approx_manufacturer_reach(spark, tables, folder.path)
    assert collect_sorted_tuples(stored_reach_df) == [
        ("M", period, 1, pytest.approx(200_000, rel=0.03))
        for period in ("202402", "all")
    ]


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    daily_lags_sql = """
        SELECT hit_ts::DATE, list((epoch_us(loaded_ts) - epoch_us(hit_ts)) / 1e6)
        FROM campaign_hits WHERE hit_ts IS NOT NULL GROUP BY ALL"""
    lags_by_day = dict(collect_tuples(sql(source, daily_lags_sql)))
    result = collect_tuples(estimates.approx_load_lag(spark, source))
    assert len(result) == len(lags_by_day)
    for day, row_count, late_count, *quantiles in result:
        lags = sorted(lags_by_day[day])
        assert (row_count, late_count) == (len(lags), sum(lag > 86_400 for lag in lags))
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            ranks = [rank for rank, lag in enumerate(lags, 1) if lag == value]
            assert (
                min(abs(rank - probability * row_count) for rank in ranks)
                <= 0.005 * row_count + 1
            )


def test_similar_audiences_have_high_recall_and_no_false_positives(spark, source):
    exact_sql = """
        WITH reached AS (
            SELECT *, count(*) OVER (PARTITION BY campaign) AS size
            FROM (SELECT DISTINCT campaign, member_id FROM campaign_hits WHERE member_id NOT NULL))
        SELECT a.campaign, b.campaign, count(*) / (a.size + b.size - count(*)) AS similarity
        FROM reached a JOIN reached b ON a.member_id = b.member_id AND a.campaign < b.campaign
        GROUP BY a.campaign, b.campaign, a.size, b.size HAVING similarity >= 0.3"""
    exact_pairs = set(collect_tuples(sql(source, exact_sql)))
    approx_pairs = collect_tuples(estimates.approx_similar_audiences(spark, source))
    assert set(approx_pairs) <= exact_pairs
    assert len(approx_pairs) == len(set(approx_pairs)) >= 0.98 * len(exact_pairs) > 0


def test_audit_sample_has_valid_sessions_and_weights(spark, source):
    sessions_sql = f"""
        SELECT campaign, list(DISTINCT session_key) FROM campaign_hits
        WHERE {IS_COUNTABLE} AND {IN_MONTH} GROUP BY campaign"""
    populations = dict(collect_tuples(sql(source, sessions_sql)))
    sampled = defaultdict(set)
    for campaign, session_key, size, weight in collect_tuples(
        estimates.session_audit_sample(spark, source)
    ):
        assert (
            session_key in populations[campaign]
            and session_key not in sampled[campaign]
        )
        assert (size, weight) == (len(populations[campaign]), size / min(size, 25))
        sampled[campaign].add(session_key)
    assert all(
        len(sampled[name]) == min(len(keys), 25) for name, keys in populations.items()
    )


def test_audit_sample_is_uniform_and_deterministic(spark):
    hits_df = spark.range(40_000).selectExpr(
        "string(id div 100) as campaign",
        "id % 100 as session_key",
        "20240201 as datekey",
    )
    hits_df = warehouse(spark).campaign_hits.unionByName(
        hits_df, allowMissingColumns=True
    )

    def draw_sample(df, seed=1):
        tables = warehouse(spark).with_tables(campaign_hits=df)
        return estimates.session_audit_sample(spark, tables, seed=seed)

    sample_counts = [
        count
        for _, count in collect_tuples(
            draw_sample(hits_df).groupBy("session_key").count()
        )
    ]
    assert (
        len(sample_counts) == 100
        and 65 < min(sample_counts)
        and max(sample_counts) < 135
    )
    duplicated_df = hits_df.union(
        hits_df.filter(F.col("session_key") < 50)
    ).repartition(5)
    assert_same_rows(draw_sample(duplicated_df), draw_sample(hits_df))
    assert collect_sorted_tuples(draw_sample(hits_df, seed=2)) != collect_sorted_tuples(
        draw_sample(hits_df)
    )
