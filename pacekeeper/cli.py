"""Command-line interface to publish the report, export geographic rules or run any other job."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from pacekeeper.cluster.folders import HadoopDirectory
from pacekeeper.functions.dates import Period
from pacekeeper.functions.pacing import DEFAULT_POLICY, PacingPolicy
from pacekeeper.plans.catalog import JOBS
from pacekeeper.report import publish_report
from pacekeeper.session import build_session
from pacekeeper.sources.database import Database, JdbcPartitioning
from pacekeeper.sources.report_queries import ReportQueries
from pacekeeper.sources.runs import RuleRun
from pacekeeper.sources.warehouse import Source, Warehouse
from pacekeeper.stores.repaired_log import RepairedLog

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    spark = build_session(f"pacekeeper {options.command}")
    return options.handler(spark, _build_source(spark, options), options)


def _run_report_command(
    spark: SparkSession, source: Source, options: argparse.Namespace
) -> int:
    run = publish_report(
        Warehouse.at(spark, source),
        HadoopDirectory(spark, options.output),
        options.run_time,
        category=options.category,
        group=options.group,
        policy=PacingPolicy(options.goal_pct, options.pause_repeated),
        with_csv=options.csv,
        queries=options.warehouse and _load_report_queries(options.warehouse),
    )
    log.info("The report is in %s", run.path)
    return 0


def _run_geo_rules_command(
    spark: SparkSession, source: Source, options: argparse.Namespace
) -> int:
    geo_lists = Warehouse.at(spark, source).geo_lists
    run = RuleRun(HadoopDirectory(spark, options.output), options.run_time)
    run.publish(geo_lists, options.text_files)
    rejected_count = run.rejected().count()
    log.info("The rules are in %s; %d lists were rejected", run.path, rejected_count)
    return 1 if rejected_count and options.strict else 0


def _run_pacing_command(
    spark: SparkSession, source: Source, options: argparse.Namespace
) -> int:
    job = JOBS[options.job]
    job_args = {
        "output": options.store,
        "run_time": options.run_time,
        "report_date": options.run_time.date(),
        "category": options.category,
        "since": options.since,
        "period": options.since and Period(options.since, options.run_time.date()),
        "rebuild": options.rebuild,
        "rebuild_days": options.rebuild_days,
    }
    job_params = inspect.signature(job).parameters
    kwargs = {
        name: job_args[name] for name in job_params if job_args.get(name) is not None
    }
    result = job(spark, source, **kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)
    return 0


def _build_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    source = (
        Warehouse.in_catalog(spark, options.catalog)
        if options.catalog
        else options.input
    )
    if options.database:
        config = json.loads(options.database.read_text())
        splits = _parse_splits(config.pop("tables", {}))
        queries = config.pop("queries", None)
        source = Warehouse.at(spark, source).with_database(
            Database(**config), splits, queries
        )
    if options.repaired_log:
        hits = RepairedLog(HadoopDirectory(spark, options.repaired_log)).hits()
        source = Warehouse.at(spark, source).with_tables(campaign_hits=hits)
    return source


def _load_report_queries(config_path: Path) -> ReportQueries:
    config = json.loads(config_path.read_text())
    splits = _parse_splits(config.pop("tables", {}))
    queries = config.pop("queries")
    return ReportQueries(Database(**config), **queries, splits=splits)


def _parse_splits(
    tables: Mapping[str, dict | None],
) -> dict[str, JdbcPartitioning | None]:
    return {name: split and JdbcPartitioning(**split) for name, split in tables.items()}


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    source_group = common.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input", help="the folder that holds the <table>.parquet inputs"
    )
    source_group.add_argument(
        "--catalog", help="the catalog namespace that holds the input tables"
    )
    common.add_argument(
        "--database",
        type=Path,
        help="a JSON file that names the tables to read over JDBC instead",
    )
    common.add_argument(
        "--repaired-log",
        help="a folder stored by hit_log_repair, to read instead of the raw log",
    )
    common.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the moment to report on, such as 2024-02-15T08:00 (default: now)",
    )

    parser = argparse.ArgumentParser(prog="pacekeeper", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' knows")

    report = subparsers.add_parser(
        "report", parents=[common], help="publish the pacing reports"
    )
    report.set_defaults(handler=_run_report_command)
    report.add_argument(
        "--output", required=True, help="the folder in which runs are published"
    )
    report.add_argument("--category", help="report on this therapeutic category only")
    report.add_argument(
        "--group", action="store_true", help="report on the analyst group only"
    )
    report.add_argument(
        "--csv", action="store_true", help="add copies for spreadsheets"
    )
    report.add_argument(
        "--warehouse",
        type=Path,
        help="a JSON file with the connection and queries of a database that counts the sessions",
    )
    report.add_argument(
        "--goal-pct",
        type=float,
        default=DEFAULT_POLICY.goal_pct,
        help="the percentage of the monthly target to steer for (default: %(default)s)",
    )
    report.add_argument(
        "--pause-repeated",
        action="store_true",
        help="also pause rules that repeat their threshold",
    )

    rules = subparsers.add_parser(
        "geo-rules", parents=[common], help="publish targeting rules"
    )
    rules.set_defaults(handler=_run_geo_rules_command)
    rules.add_argument(
        "--output", required=True, help="the folder in which runs are published"
    )
    rules.add_argument(
        "--text-files", action="store_true", help="add a text file for each rule"
    )
    rules.add_argument(
        "--strict", action="store_true", help="exit with 1 if a list is rejected"
    )

    run = subparsers.add_parser("run", parents=[common], help="run any job by name")
    run.set_defaults(handler=_run_pacing_command)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--store", help="the folder in which the job keeps its tables and progress"
    )
    run.add_argument(
        "--save", help="a new folder for the result; without it, rows are shown"
    )
    run.add_argument(
        "--category", help="the therapeutic category, for jobs that take one"
    )
    run.add_argument(
        "--since",
        type=date.fromisoformat,
        help="the first day, for jobs that look at a period",
    )
    run.add_argument(
        "--rebuild", type=int, nargs="+", help="stored months to redo, as yyyyMM"
    )
    run.add_argument(
        "--rebuild-days", type=date.fromisoformat, nargs="+", help="stored days to redo"
    )
    return parser
