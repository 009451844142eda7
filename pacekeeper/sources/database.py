"""Read query results from a SQL database over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.sources.schemas import Columns, enforce_schema

READ_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}

# SQL templates, keyed by JDBC dialect, that distinguish strings the database's collation may
# treat as equal. Derby's default collation ignores only trailing spaces, so length is enough.
EXACT_MATCH_EXPRESSIONS = {
    "db2": "HEX({})",
    "derby": "LENGTH({})",
    "mariadb": "SHA2({}, 256)",
    "mysql": "SHA2({}, 256)",
    "oracle": "STANDARD_HASH({}, 'SHA256')",
    "postgresql": "CONVERT_TO({}, 'UTF8')",
    "sqlserver": "HASHBYTES('SHA2_256', {})",
}


class UnsafeCollationError(ValueError):
    """Raised when a database's collation may ignore differences in case, accents or spaces."""


@dataclass(frozen=True)
class JdbcPartitioning:
    """Partition a read across ``parts`` connections by equal ranges of a numeric or date column.

    ``lowest`` and ``highest`` are the partition bounds. Providing both skips the min/max query
    and keeps outliers from stretching the ranges. Out-of-bounds rows and nulls are still read, by
    the outermost partitions.
    """

    column: str
    parts: int
    lowest: int | date | str | None = None
    highest: int | date | str | None = None

    def __post_init__(self) -> None:
        if self.parts < 1:
            raise ValueError(f"a read can't be split into {self.parts} parts")


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection options, such as ``user`` and ``password``.

    ``spelling`` overrides the dialect's entry in ``EXACT_MATCH_EXPRESSIONS``. It is only used when
    the database groups by a string column, in which case it is required for unknown dialects.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    spelling: str | None = None

    def spelling_of(self, column: str) -> str:
        """Return an extra GROUP BY expression so that only identical strings are grouped together."""
        dialect = self.url.removeprefix("jdbc:").partition(":")[0].lower()
        if not (template := self.spelling or EXACT_MATCH_EXPRESSIONS.get(dialect)):
            raise UnsafeCollationError(
                f"how {dialect} compares text is unknown; give the database a spelling"
            )
        return template.replace("{}", column)

    def read(
        self,
        spark: SparkSession,
        query: str,
        columns: Columns,
        partitioning: JdbcPartitioning | None = None,
    ) -> DataFrame:
        """Run ``query`` in the database and enforce the ``columns`` schema on its result.

        Column names are matched case-insensitively, since databases fold case differently. Large
        results need ``partitioning``, or a single task fetches every row. Spark pushes down
        subsequent numeric and date filters, but evaluates string filters itself.
        """
        partition_options = {}
        if partitioning and (bounds := self._ends(spark, query, partitioning)):
            option_names = (
                "partitionColumn",
                "numPartitions",
                "lowerBound",
                "upperBound",
            )
            partition_options = dict(
                zip(
                    option_names,
                    map(str, (partitioning.column, partitioning.parts, *bounds)),
                    strict=True,
                )
            )
        df = self._load(spark, query, partition_options)
        df = enforce_schema(
            df.toDF(*(name.lower() for name in df.columns)), columns, query
        )
        # Databases often ignore case and trailing spaces, and Spark doesn't re-evaluate pushed-down
        # filters. Wrapping string columns in a no-op expression prevents predicate pushdown.
        string_columns = (name for name, dtype in columns.items() if dtype == "string")
        return df.withColumns(
            {name: F.concat(name, F.lit("")) for name in string_columns}
        )

    def check(self, spark: SparkSession, query: str, columns: Columns) -> None:
        """Raise ``SchemaMismatch`` unless the query matches ``columns``. Fetches no rows."""
        self.read(spark, query, columns)

    def parts(
        self, spark: SparkSession, query: str, partitioning: JdbcPartitioning | None
    ) -> list[str]:
        """Split ``query`` by an integer column into disjoint range queries that cover every row.

        Unlike a partitioned read, this lets the database aggregate each range before it is fetched.
        """
        if not (
            partitioning
            and partitioning.parts > 1
            and (bounds := self._ends(spark, query, partitioning))
        ):
            return [query]
        (lower_bound, upper_bound), column = map(int, bounds), partitioning.column
        indices = range(1, partitioning.parts)
        split_points = sorted(
            {
                lower_bound + (upper_bound + 1 - lower_bound) * i // partitioning.parts
                for i in indices
            }
        )
        predicates = [
            f"{column} < {split_points[0]} OR {column} IS NULL",
            *(
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(split_points)
            ),
            f"{column} >= {split_points[-1]}",
        ]
        return [
            f"SELECT * FROM ({query}) whole WHERE {predicate}"
            for predicate in predicates
        ]

    def _ends(
        self, spark: SparkSession, query: str, partitioning: JdbcPartitioning
    ) -> tuple | None:
        bounds = partitioning.lowest, partitioning.highest
        if None in bounds:
            min_max_sql = f"MIN({partitioning.column}) AS lowest, MAX({partitioning.column}) AS highest"
            actual_bounds = self._load(
                spark, f"SELECT {min_max_sql} FROM ({query}) whole", {}
            ).first()
            bounds = tuple(
                actual if configured is None else configured
                for configured, actual in zip(bounds, actual_bounds)
            )
        return None if None in bounds else bounds

    def _load(
        self, spark: SparkSession, query: str, partition_options: Mapping[str, str]
    ) -> DataFrame:
        options = {
            **READ_OPTIONS,
            **self.options,
            **partition_options,
            "dbtable": f"({query}) query_result",
        }
        return spark.read.format("jdbc").options(url=self.url, **options).load()
