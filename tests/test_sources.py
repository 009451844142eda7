"""Tests for file, catalog and JDBC sources, and for the persisted table types."""

import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pacekeeper.functions.numbers import add_known, is_finite
from pacekeeper.operators.campaigns import get_campaign_manufacturers
from pacekeeper.plans.reports import quick_guide
from pacekeeper.plans.steps import month_hits
from pacekeeper.sources import tables
from pacekeeper.sources.database import Database, JdbcPartitioning
from pacekeeper.sources.schemas import SchemaMismatch
from pacekeeper.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    forecast,
    make_df,
    make_hit,
    collect_sorted_tuples,
    create_test_database,
    collect_tuples,
    warehouse,
)

SCHEMA = "name string, amount bigint"


def test_rejects_schema_mismatch_and_unknown_table(spark):
    hits_df = (
        warehouse(spark)
        .campaign_hits.drop("member_id")
        .withColumn("datekey", F.lit("today"))
    )
    with pytest.raises(
        SchemaMismatch, match="datekey is string .* member_id is missing"
    ):
        warehouse(spark).with_tables(campaign_hits=hits_df).table("campaign_hits")
    with pytest.raises(ValueError, match="not input tables"):
        warehouse(spark).with_tables(hits=hits_df)


def test_nan_is_read_as_null(spark):
    source = warehouse(
        spark, monitor_output=[forecast("A", projected_engagements=float("nan"))]
    )
    assert collect_tuples(source.monitor_output.select("projected_engagements")) == [
        (None,)
    ]


def test_catalog_read_drops_extra_columns(spark):
    maxed_out_df = make_df(spark, "added_by string, campaign string", [("me", "A")])
    maxed_out_df.createGlobalTempView("maxed_out")
    assert collect_tuples(Warehouse.in_catalog(spark, "global_temp").maxed_out) == [
        ("A",)
    ]


def test_partitioned_jdbc_read_matches_source_rows(spark):
    rows = [
        ("A", "Manufacturer", "Büro 健康"),
        ("A", "Manufacturer ", "padded"),
        ("A ", "Manufacturer", ""),
        (None, "Manufacturer", None),
        ("x" * 40_000, "Manufacturer", "long"),
    ]
    schema = "ID int, CAMPAIGN string, LABEL_CATEGORY string, LABEL_NAME string"
    labels_df = make_df(
        spark, schema, [(row_id or None, *row) for row_id, row in enumerate(rows)]
    )
    database = Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    writer = labels_df.write.option(
        "createTableColumnTypes", "LABEL_CATEGORY VARCHAR(20)"
    )
    writer.jdbc(database.url, "campaign_labels")

    partitioning = {"campaign_labels": JdbcPartitioning("id", parts=3)}
    jdbc_df = warehouse(spark).with_database(database, partitioning).campaign_labels
    expected_df = labels_df.select(*jdbc_df.columns)
    assert jdbc_df.select(F.spark_partition_id()).distinct().count() == 3
    assert_same_rows(jdbc_df, expected_df)
    assert_same_rows(
        get_campaign_manufacturers(jdbc_df), get_campaign_manufacturers(expected_df)
    )

    empty_query = "SELECT id FROM campaign_labels WHERE id < 0"
    assert (
        collect_tuples(
            database.read(
                spark, empty_query, {"id": "int"}, JdbcPartitioning("id", parts=3)
            )
        )
        == []
    )
    with pytest.raises(SchemaMismatch):
        database.read(spark, empty_query, {"id": "string"})


def test_quick_guide_matches_between_jdbc_and_file_sources(spark, awkward):
    file_source = Warehouse.at(spark, awkward)
    finite_df = file_source.monitor_output.filter(
        is_finite("projected_over_under_budget")
    )
    file_source = file_source.with_tables(monitor_output=finite_df)
    database = Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    partitioning = {
        "campaign_hits": JdbcPartitioning("session_key", parts=4),
        "monitor_output": None,
    }
    for name in partitioning:
        df = file_source.table(name)
        df.toDF(*map(str.upper, df.columns)).write.jdbc(database.url, name)
    jdbc_source = file_source.with_database(database, partitioning)
    assert_same_rows(jdbc_source.campaign_hits, file_source.campaign_hits)
    assert_same_rows(quick_guide(spark, jdbc_source), quick_guide(spark, file_source))


def test_jdbc_pushes_down_date_filters_but_not_string_filters(spark, capsys):
    hits = [
        make_hit("A", 1, 20240131),
        make_hit("A", 2, 20240201),
        make_hit("A ", 3, 20240229),
    ]
    source = warehouse(spark, campaign_hits=hits)
    database, queries = create_test_database(source, "campaign_hits")
    df = month_hits(spark, source.with_database(database, queries=queries)).filter(
        "campaign = 'A'"
    )
    assert collect_tuples(df.select("session_key")) == [(2,)]
    df.explain("formatted")
    (pushed_filters,) = (
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    )
    assert (
        "*GreaterThanOrEqual(DATEKEY,20240201), *LessThanOrEqual(DATEKEY,20240229)"
        in pushed_filters
    )
    assert "EqualTo" not in pushed_filters


def test_compaction_preserves_rows_and_limits_directories_read(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_MERGED_COMMITS", 2)
    table = tables.CompactingTable(folder, SCHEMA, "amount")
    for amount, load_id in enumerate("abcde"):
        table.write(load_id, make_df(spark, SCHEMA, [(load_id, amount)]))
    assert (
        table.loads()
        == [name for name, _ in collect_sorted_tuples(table.read())]
        == list("abcde")
    )
    assert [name for name, _ in collect_sorted_tuples(table.read_before("d"))] == list(
        "abc"
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_append_is_idempotent_per_load_id(spark, folder):
    table = tables.AppendTable(folder, SCHEMA, partition_by=["name"])
    assert collect_tuples(table.read()) == []
    for load_id, amount in [("b_1", 1), ("a", 2), ("b_1", 3)]:
        table.write(load_id, make_df(spark, SCHEMA, [("x", amount)]))
    assert table.loads() == ["b_1", "a"]
    assert collect_sorted_tuples(table.read()) == [("x", 1), ("x", 2)]
    assert collect_tuples(table.read_load("a")) == [("x", 2)]
    with pytest.raises(ValueError, match="cannot name a load"):
        table.write("../elsewhere", table.read())


def test_upserted_rows_and_load_ids_are_preserved_across_snapshots(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_MERGED_COMMITS", 2)
    table = tables.UpsertTable(folder, SCHEMA, ["name"])
    for load_id in "abcda":
        increments_df = make_df(spark, SCHEMA, [(load_id, 1), ("all", 1)])
        table.write(load_id, table.merged_with(increments_df, {"amount": add_known}))
    assert table.loads() == list("abcd")
    assert dict(collect_tuples(table.read())) == {
        "a": 1,
        "b": 1,
        "c": 1,
        "d": 1,
        "all": 4,
    }
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_group_upsert_replaces_all_rows_for_matching_keys(spark, folder):
    table = tables.GroupUpsertTable(folder, SCHEMA, ["name"])
    table.write(
        "first", make_df(spark, SCHEMA, [("x", 1), ("x", 2), ("y", 3), ("y", 3)])
    )
    table.write("second", make_df(spark, SCHEMA, [("x", 4)]))
    assert collect_sorted_tuples(table.read()) == [("x", 4), ("y", 3), ("y", 3)]


def test_snapshot_is_rewritten_only_when_rows_change(spark, folder):
    table = tables.SnapshotTable(folder)
    initial_rows = [("x", 1), ("y", None)]
    updated_rows = [("x", 1)]
    for rows, expected_versions in [
        (initial_rows, 1),
        (initial_rows[::-1], 1),
        (updated_rows, 2),
        (initial_rows, 3),
    ]:
        assert collect_sorted_tuples(
            table.replace(make_df(spark, SCHEMA, rows))
        ) == sorted(rows)
        assert len(folder.names()) == expected_versions
