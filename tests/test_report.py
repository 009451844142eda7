"""Tests for the pacing report's metrics, sort order and publishing."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pacekeeper.functions.campaigns import SEVEN_DAY_MONITOR
from pacekeeper.operators.reports import CAMPAIGN_TOTALS, LAYOUTS, QUICK_GUIDE
from pacekeeper.plans import reports, reports_sql
from pacekeeper.report import publish_report
from pacekeeper.sources.schemas import SchemaMismatch
from tests.support import (
    assert_same_rows,
    forecast,
    make_hit,
    sql,
    table,
    collect_tuples,
    warehouse,
)

RUN_TIME = datetime(2024, 2, 15, 8)
RUN_NAME = "Campaign_Monitoring_20240215_080000"

# Campaign -> (contracted total, monthly target, category).
CAMPAIGN_TERMS = {
    "A": (9, 4, "Sleep"),
    "B": (2, 10, None),
    "C": (800, 5, "Pain"),
    "D": (10, 5, "Sleep"),
    "E": (0, 0, "cm"),
    "never delivered": (5, 5, "Pain"),
}
HITS = [
    *(
        make_hit("A", 1, 20240131),
        make_hit("A", 1, 20240201),
        make_hit("A", 3, 20240301),
    ),
    *(make_hit("A", 2, 20240229), make_hit("A", 2, 20240229)),
    *(make_hit("B", 1, 20240210), make_hit("B", 2, 20240211)),
    make_hit("C", 1, 20240105),
    make_hit("D", None, 20240205),
    make_hit("E", 1, 20240205),
]


@pytest.fixture
def tables(spark):
    rows = [
        forecast(
            name,
            total_engagements=contracted_total,
            delivery_target=target,
            condition_category=category,
        )
        for name, (contracted_total, target, category) in CAMPAIGN_TERMS.items()
    ]
    return warehouse(
        spark,
        monitor_output=rows
        + [row | {"monitor_name": SEVEN_DAY_MONITOR} for row in rows],
        campaign_hits=HITS,
        custom_targets=[{"campaign": "B", "custom_target": 1}],
        campaign_notes=[{"campaign": "A", "note": ' said "no",\nthen yes '}],
        category_groups=[{"group_code": "CM", "category": "Sleep"}] * 2,
    )


def campaigns(df):
    return "".join(name for (name,) in collect_tuples(df.select("campaign")))


def test_totals_count_distinct_sessions_and_sort_by_completion_descending(
    spark, tables
):
    assert collect_tuples(reports.campaign_totals(spark, tables)) == [
        ("B", 2, 100.0, 2, 1, 200.0),
        ("A", 9, 33.33, 2, 4, 50.0),
        ("C", 800, 0.12, None, 5, 0.0),
        ("D", 10, 0.0, 0, 5, 0.0),
        ("E", 0, None, 1, 0, None),
    ]


def test_duplicate_input_rows_do_not_change_quick_guide(spark, sample_tables):
    duplicated_tables = {
        name: sample_tables.table(name).union(sample_tables.table(name))
        for name in ("campaign_hits", "monitor_output", "campaign_labels", "maxed_out")
    }
    guide_df = reports.quick_guide(
        spark, sample_tables.with_tables(**duplicated_tables)
    )
    assert_same_rows(guide_df, reports.quick_guide(spark, sample_tables))


def test_report_date_determines_reporting_month(spark, tables):
    january_df = reports.campaign_totals(spark, tables, report_date=date(2024, 1, 2))
    assert campaigns(january_df.filter("monthly_sessions = 1")) == "AC"


@pytest.mark.parametrize(
    "category, expected",
    [(None, "CADEB"), ("", "CADEB"), ("Pain", "C"), ("pain", ""), ("cM", "AD")],
)
def test_quick_guide_is_filtered_and_ordered_by_category(
    spark, tables, category, expected
):
    assert campaigns(reports.quick_guide(spark, tables, category=category)) == expected


def test_projections_are_ordered_by_campaign(spark, tables):
    assert campaigns(reports.monitoring_table(spark, tables)) == "AABBCCDDEE"
    assert campaigns(reports.projection_7_day(spark, tables)) == "ABCDE"


@pytest.mark.parametrize(
    "name, entry",
    [("custom_targets", {"custom_target": 3}), ("campaign_notes", {"note": None})],
)
@pytest.mark.parametrize("campaign", ["A", "in no report"])
def test_quick_guide_rejects_duplicate_campaign_config(
    spark, tables, name, entry, campaign
):
    duplicates_df = table(spark, name, [{"campaign": campaign, **entry}] * 2)
    with pytest.raises(
        Exception, match=f"{name} lists the campaign '{campaign}' more than once"
    ):
        reports.quick_guide(
            spark, tables.with_tables(**{name: duplicates_df})
        ).collect()


def test_run_writes_four_reports_with_display_headers(tables, folder):
    run = publish_report(tables, folder, RUN_TIME, with_csv=True)
    assert folder.names() == [RUN_NAME]
    assert run.read(CAMPAIGN_TOTALS).columns == [
        "campaign",
        "ContractedTotal",
        "% Contract Complete",
        "CurrentMonthlyTotal",
        "MonthlyTarget",
        "MTD % Complete",
    ]
    for layout, expected_order in zip(
        LAYOUTS, ["CADEB", "ABCDE", "ABCDE", "BACDE"], strict=True
    ):
        parquet_table = pq.read_table(
            sorted(Path(folder.path, RUN_NAME, layout.title).glob("part-*"))
        )
        assert "".join(parquet_table["campaign"].to_pylist()) == expected_order
        assert_same_rows(run.read_csv(layout), parquet_table)


def test_empty_report_preserves_columns(tables, folder):
    run = publish_report(tables, folder, RUN_TIME, category="no such category")
    assert [run.read(layout).columns for layout in LAYOUTS] == [
        list(layout.headers.values()) for layout in LAYOUTS
    ]
    assert collect_tuples(run.index()) == []


def test_publish_is_atomic_and_idempotent(spark, tables, folder):
    invalid_tables = tables.with_tables(
        campaign_notes=tables.campaign_notes.union(tables.campaign_notes)
    )
    with pytest.raises(Exception, match="more than once"):
        publish_report(invalid_tables, folder, RUN_TIME, group=True)
    assert list(Path(folder.path).iterdir()) == []

    publish_report(tables, folder, RUN_TIME, category="Pain", group=True)
    files = sorted(Path(folder.path).rglob("*"))
    run = publish_report(tables, folder, RUN_TIME, category="CM")
    assert sorted(Path(folder.path).rglob("*")) == files
    assert sorted(campaigns(run.read(QUICK_GUIDE))) == ["A", "D"]

    with pytest.raises(FileExistsError, match="other settings"):
        publish_report(tables, folder, RUN_TIME, category="Pain")


def test_schema_mismatch_fails_run_before_reading_hit_log(spark, tables, folder):
    unreadable_hits_df = tables.campaign_hits.filter(
        "raise_error('the log was read') is null"
    )
    wrong_type_df = spark.range(1).toDF("campaign")
    invalid_tables = tables.with_tables(
        campaign_hits=unreadable_hits_df, maxed_out=wrong_type_df
    )
    with pytest.raises(SchemaMismatch, match="maxed_out: campaign is bigint"):
        publish_report(invalid_tables, folder, RUN_TIME)


def test_row_positions_are_contiguous_across_part_files(spark, sample, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    index_df = reports.monitoring_report_run(session, sample, folder.path)
    assert len((folder / RUN_NAME / QUICK_GUIDE.title).names()) > 1
    assert_same_rows(index_df, sql(sample, reports_sql.MONITORING_REPORT_RUN))
