"""Tests for the physical plan properties that determine job cost at scale."""

import re

import pytest

from pacekeeper.plans import delivery, estimates, forecasts, reports, steps


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain_job(job):
        job(spark, sample).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def find_hit_log_scans(plan):
    return [node for node in plan.split("\n\n") if "campaign_hits.parquet" in node]


@pytest.mark.parametrize("job", [reports.quick_guide, reports.campaign_totals])
def test_report_scans_hit_log_once_with_column_pruning(plan_of, job):
    plan = plan_of(job)
    (scan,) = find_hit_log_scans(plan)
    assert "struct<campaign:string,session_key:bigint,datekey:int>" in scan
    assert not re.search("Expand|Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_sessions_are_shuffled_once_by_campaign_and_session_key(plan_of):
    nodes = plan_of(delivery.campaign_session_counts).split("\n\n")
    (shuffle,) = [
        node for node in nodes if "hashpartitioning" in node and "session_key" in node
    ]
    assert re.search(r"hashpartitioning\(campaign#\d+, session_key#", shuffle)


@pytest.mark.parametrize(
    "job",
    [
        delivery.daily_pacing_curve,
        delivery.top_shortfalls,
        forecasts.five_week_projection,
    ],
)
def test_date_filters_are_pushed_down_to_scan(plan_of, job):
    (scan,) = find_hit_log_scans(plan_of(job))
    assert "GreaterThanOrEqual(datekey" in scan and "LessThanOrEqual(datekey" in scan


@pytest.mark.parametrize(
    "job", [delivery.top_shortfalls, estimates.session_audit_sample]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job))


def test_geo_rules_are_rendered_without_shuffle(plan_of):
    assert "Exchange" not in plan_of(steps.geo_rules)
