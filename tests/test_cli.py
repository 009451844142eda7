"""End-to-end CLI tests, from argument parsing to published output."""

import json
import uuid

import pytest

from pacekeeper.cli import main
from tests.support import (
    forecast,
    make_df,
    make_hit,
    create_test_database,
    collect_tuples,
    warehouse,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_report_publishes_output_for_thirty_day_month(spark, awkward, folder):
    options = ["--run-time", "2023-11-30T23:59:58", "--category", "Sleep"]
    assert main(["report", "--input", awkward, "--output", folder.path, *options]) == 0
    guide_df = spark.read.parquet(
        f"{folder.path}/Campaign_Monitoring_20231130_235958/Quick Guide"
    )
    assert collect_tuples(guide_df.select("Therapeutic Category").distinct()) == [
        ("Sleep",)
    ]


def test_rejected_geo_lists_fail_export_only_in_strict_mode(awkward, folder):
    command = [
        "geo-rules",
        "--input",
        awkward,
        "--output",
        folder.path,
        "--run-time",
        "2024-02-15",
    ]
    assert (main(command), main([*command, "--strict"])) == (0, 1)
    assert folder.names() == ["format_zip_for_config_202402150000"]


def test_run_supports_mixed_file_and_jdbc_sources(spark, awkward, folder, tmp_path):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    geo_lists_df = make_df(
        spark, "LIST_ID bigint, RAW string, CAMPAIGN string", [(7, "N/A", "A")]
    )
    geo_lists_df.write.jdbc(url, "geo_lists")
    config_path = tmp_path / "database.json"
    partitioning = {"column": "list_id", "parts": 2}
    config_path.write_text(
        json.dumps({"url": url, "tables": {"geo_lists": partitioning}})
    )

    input_args = ["--input", awkward, "--database", str(config_path)]
    assert main(["run", "geo_token_audit", *input_args, "--save", folder.path]) == 0
    assert collect_tuples(spark.read.parquet(folder.path)) == [
        (7, 0, "N/A", "invalid", False, None)
    ]


def test_report_pushes_session_counts_down_to_warehouse(
    spark, awkward, folder, tmp_path
):
    source = warehouse(
        spark,
        campaign_hits=[make_hit("W", 1, 20240201)],
        monitor_output=[forecast("W")],
    )
    table_names = "monitor_output", "campaign_hits", "campaign_labels"
    database, queries = create_test_database(source, *table_names)
    config_path = tmp_path / "warehouse.json"
    partitioning = {
        "campaign_hits": {
            "column": "session_key",
            "parts": 2,
            "lowest": 0,
            "highest": 9,
        }
    }
    config_path.write_text(
        json.dumps({"url": database.url, "queries": queries, "tables": partitioning})
    )

    options = ["--warehouse", str(config_path), "--run-time", "2024-02-15"]
    assert main(["report", "--input", awkward, "--output", folder.path, *options]) == 0
    run_dir = f"{folder.path}/Campaign_Monitoring_20240215_000000"
    totals_df = spark.read.parquet(f"{run_dir}/Campaign Totals")
    assert collect_tuples(totals_df.select("campaign", "CurrentMonthlyTotal")) == [
        ("W", 1)
    ]


def test_jobs_command_lists_names_and_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert (
        "top_shortfalls                  The campaigns furthest"
        in capsys.readouterr().out
    )
