"""Access to the input tables in Parquet, a catalog or a database, with schema validation."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from pacekeeper.cluster.resources import run_concurrently
from pacekeeper.sources.database import Database, JdbcPartitioning
from pacekeeper.sources.schemas import TABLES, enforce_schema


class _TableDescriptor:
    """A descriptor that returns the warehouse table with the same name as the attribute."""

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(self, warehouse: Warehouse | None, owner: type) -> DataFrame:
        return self if warehouse is None else warehouse.table(self._name)


class Warehouse:
    """Provides the input tables by name. Each is lazily loaded and validated on first access."""

    campaign_hits = _TableDescriptor()
    monitor_output = _TableDescriptor()
    monitor_history = _TableDescriptor()
    campaign_changes = _TableDescriptor()
    campaign_labels = _TableDescriptor()
    geo_lists = _TableDescriptor()
    audience = _TableDescriptor()
    custom_targets = _TableDescriptor()
    campaign_notes = _TableDescriptor()
    excluded_campaigns = _TableDescriptor()
    maxed_out = _TableDescriptor()
    category_groups = _TableDescriptor()

    def __init__(
        self, spark: SparkSession, read_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._read = read_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, source: Source) -> Warehouse:
        """Create a warehouse over ``<source>/<name>.parquet``, or return an existing one as is."""
        if isinstance(source, Warehouse):
            return source
        return cls(spark, lambda name: spark.read.parquet(f"{source}/{name}.parquet"))

    @classmethod
    def in_catalog(cls, spark: SparkSession, namespace: str) -> Warehouse:
        """Create a warehouse over the catalog tables or views ``<namespace>.<name>``."""
        return cls(spark, lambda name: spark.table(f"{namespace}.{name}"))

    def table(self, name: str) -> DataFrame:
        """Return a table's declared columns; raise ``SchemaMismatch`` if any are missing."""
        if name not in self._opened:
            self._opened[name] = enforce_schema(self._read(name), TABLES[name], name)
        return self._opened[name]

    def check(self, *names: str) -> None:
        """Load and validate the named tables concurrently, to fail fast before any processing."""
        run_concurrently(
            self.spark, self.table, [name for name in names if name not in self._opened]
        )

    def with_tables(self, **tables: DataFrame) -> Warehouse:
        """Return a copy of this warehouse with the given tables overridden."""
        unknown_names = tables.keys() - TABLES.keys()
        if unknown_names:
            raise ValueError(f"not input tables: {sorted(unknown_names)}")

        def read_table(name: str) -> DataFrame:
            return tables[name] if name in tables else self.table(name)

        return Warehouse(self.spark, read_table)

    def with_database(
        self,
        database: Database,
        partitioning: Mapping[str, JdbcPartitioning | None] | None = None,
        queries: Mapping[str, str] | None = None,
    ) -> Warehouse:
        """Return a copy that reads the tables in ``partitioning`` or ``queries`` from a database.

        Supply a query for any table that has a different name or columns in the database.
        """
        partitioning = partitioning or {}
        queries = {name: f"SELECT * FROM {name}" for name in partitioning} | dict(
            queries or {}
        )
        return self.with_tables(
            **{
                name: database.read(
                    self.spark, query, TABLES[name], partitioning.get(name)
                )
                for name, query in queries.items()
            }
        )


Source = Warehouse | str
