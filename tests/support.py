"""Helpers for building small test tables and comparing results."""

import importlib
import json
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.cluster.folders import HadoopDirectory
from pacekeeper.functions.campaigns import TEN_HOUR_MONITOR
from pacekeeper.plans.catalog import JOBS
from pacekeeper.sources.database import Database
from pacekeeper.sources.schemas import TABLES, to_ddl
from pacekeeper.sources.warehouse import Warehouse

Row = Mapping[str, object]

AGE = 'DateDiffDays(PatientAnswer("Required.DateOfBirth"), GetDate())'

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_hit(
    campaign: str | None, session_key: int | None, datekey: int | None, **more: object
) -> Row:
    """Build an engagement log row."""
    key_fields = {"campaign": campaign, "session_key": session_key, "datekey": datekey}
    return {**key_fields, "loaded_ts": datetime(2024, 2, 1), **more}


def forecast(campaign: str | None, **more: object) -> Row:
    """Build a campaign-level output row for the ten-hour monitor."""
    defaults = {"monitor_name": TEN_HOUR_MONITOR, "stream_level_projection": "false"}
    return {"campaign": campaign, **defaults, **more}


def make_arrow_table(columns: Mapping[str, str], rows: Iterable[Row]) -> pa.Table:
    """Build an Arrow table with the given columns, filling missing fields with nulls."""
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns.items())
    return pa.Table.from_pylist(list(rows), schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a DataFrame from tuples without starting Python workers."""
    columns = dict(column.split() for column in schema.split(","))
    arrow_table = make_arrow_table(
        columns, (dict(zip(columns, row, strict=True)) for row in rows)
    )
    return spark.createDataFrame(arrow_table, schema)


def table(spark: SparkSession, name: str, rows: Iterable[Row]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(TABLES[name], rows), to_ddl(TABLES[name])
    )


def warehouse(spark: SparkSession, **rows: Iterable[Row]) -> Warehouse:
    """Create a warehouse from the rows given per table; unspecified tables are empty."""
    return Warehouse(spark, lambda name: table(spark, name, rows.get(name, [])))


def write_tables(directory: Path, **rows: Iterable[Row]) -> str:
    """Write the input tables as Parquet and return the directory; unspecified tables are empty."""
    for name, columns in TABLES.items():
        pq.write_table(
            make_arrow_table(columns, rows.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def create_test_database(
    source: Warehouse, *table_names: str
) -> tuple[Database, dict[str, str]]:
    """Load tables into a new in-memory Derby database, renaming the campaign column to NAME.

    Returns the database and, for each table, a query that aliases NAME back to campaign.
    """
    database = Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    queries = {}
    for name in table_names:
        df = source.table(name).withColumnRenamed("campaign", "name")
        df = df.toDF(*map(str.upper, df.columns))
        writer = df.dropna(subset="name").write
        writer.option("createTableColumnTypes", "NAME VARCHAR(100)").jdbc(
            database.url, name
        )
        # Spark can't write nulls to a Derby VARCHAR column, so append those rows without it.
        df.filter("name is null").drop("name").write.jdbc(database.url, name, "append")
        queries[name] = f"SELECT stored.*, name AS campaign FROM {name} stored"
    return database, queries


def sql(input_dir: str, query: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the input tables in ``input_dir`` and any extra Arrow tables."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create(name)
        for name, arrow_table in extra_tables.items():
            connection.register(name, arrow_table)
        return pa.table(connection.sql(query))


def get_job_sql(name: str) -> str:
    """Return the reference SQL query for the named job."""
    return getattr(
        importlib.import_module(f"{JOBS[name].__module__}_sql"), name.upper()
    )


def max_partition_share(rows):
    """Return the fraction of rows in the largest partition."""
    counts = [
        count
        for _, count in collect_tuples(rows.groupBy(F.spark_partition_id()).count())
    ]
    return max(counts) / sum(counts)


@dataclass
class QueryMetrics:
    """Physical plans and input and shuffle metrics for a set of Spark queries."""

    plans: list[str] = field(default_factory=list)
    rows_read: int = 0
    shuffled_rows: int = 0
    most_in_a_task: int = 0
    shuffled_bytes: int = 0
    rows_by_step: Counter[int] = field(default_factory=Counter)

    def scans_of(self, file: str) -> list[str]:
        """Return the descriptions of the plan nodes that scan ``file``."""
        nodes = (node for plan in self.plans for node in plan.split("\n\n"))
        return [node for node in nodes if file in node]


@contextmanager
def metered(spark: SparkSession) -> Iterator[QueryMetrics]:
    """Collect metrics for all queries run in the block, using a temporary event log."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    query_metrics = QueryMetrics()
    conf = context.getConf()
    for name in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(name, "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield query_metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if event["Event"].endswith("SQLExecutionStart"):
                query_metrics.plans.append(event["physicalPlanDescription"])
            elif task_metrics := event.get("Task Metrics"):
                records_written = task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                records_read = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                query_metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
                query_metrics.shuffled_rows += records_written
                query_metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                query_metrics.most_in_a_task = max(
                    query_metrics.most_in_a_task, records_written, records_read
                )
                for accumulator in event["Task Info"]["Accumulables"]:
                    if accumulator.get("Name") == "number of output rows":
                        query_metrics.rows_by_step[accumulator["ID"]] += int(
                            accumulator["Update"]
                        )


class Stopped(Exception):
    """Simulated failure that interrupts a running job."""


@contextmanager
def stop_before_publishing(path_part: str) -> Iterator[None]:
    """Raise ``Stopped`` just before staged output is published to a path containing ``path_part``."""
    original_move_to = HadoopDirectory.move_to

    def move_or_raise(staging_dir: HadoopDirectory, target: HadoopDirectory) -> None:
        if path_part in target.path:
            raise Stopped(target.path)
        original_move_to(staging_dir, target)

    with mock.patch.object(HadoopDirectory, "move_to", move_or_raise):
        yield


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def collect_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, ignoring floating-point noise when sorting."""

    def sort_key(value: object) -> tuple:
        return (
            value is not None,
            round(value, 6) if isinstance(value, float) else value,
        )

    return sorted(
        collect_tuples(result), key=lambda row: [sort_key(value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same schema and rows, including duplicates, in any order."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
