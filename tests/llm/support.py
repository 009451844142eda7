"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

Document = tuple[int | None, str | None]

# Internal and output column names of the operators, which may collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "text_key",
    "fingerprint",
    "component_id",
    "node",
    "spans",
    "chains",
    "outcome",
    "score",
    "label",
    "size",
    "count",
    "ids",
    "_slice",
    "dotted.name",
)

# Edge cases for splitting, case conversion and counting.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    " lead and trail  \n",
    "İstanbul ÄÖÜ straße\u00a0nbsp\u2003em\u3000wide \u00a0 \u0085x",
    "emoji 😀😀 and 中文没有空格 e\u0301",
    "nul\0byte \x1c\x1d file\x1fseparators",
    "it's we'LL ''s 'tis 1st 2,5%  \n\n  x <|endoftext|>",
)


def documents(
    spark: SparkSession, rows: Iterable[Document], parts: int = 3
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with ``parts`` partitions."""
    return make_df(spark, "doc_id bigint, text string", rows).repartition(parts)


def with_clashing_columns(
    rows: DataFrame, names: Sequence[str] = CONFLICTING_COLUMN_NAMES
) -> DataFrame:
    """Add a literal column for each of ``names``, with the column name as its value."""
    return rows.withColumns({name: F.lit(name) for name in names})


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with auto-broadcast disabled, so joins take their large-table code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def prose(words: int, seed: int) -> str:
    """Generate random words in a sequence specific to ``seed``."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "ción",
        "da",
        "el",
        "fü",
        "go",
        "hi",
        "ist",
        "ko",
        "lu",
        "men",
        "st",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(words)
    )


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int | None, dict]:
    """Collect the rows into a dictionary keyed by ``id_col``."""
    return {row[id_col]: row for row in collect_dicts(df)}
