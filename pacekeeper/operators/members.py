"""Derive per-member attributes from the audience table, where members who moved have multiple rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.functions.geo import extract_address_codes, extract_address_state


def get_birth_dates(audience: DataFrame) -> DataFrame:
    """Return the earliest non-null ``date_of_birth`` for each member."""
    with_birth_date = audience.filter(F.col("date_of_birth").isNotNull())
    return with_birth_date.groupBy("member_id").agg(
        F.min("date_of_birth").alias("date_of_birth")
    )


def get_member_ages(audience: DataFrame, as_of_date: date) -> DataFrame:
    """Return the ``age`` in days of each member with a birth date on or before ``as_of_date``."""
    age = F.datediff(F.lit(as_of_date), "date_of_birth").cast("bigint").alias("age")
    return get_birth_dates(audience).select("member_id", age).filter(F.col("age") >= 0)


def get_member_codes(audience: DataFrame) -> DataFrame:
    """Return the distinct (``member_id``, ``code``) pairs extracted from member addresses."""
    return audience.select(
        "member_id", F.explode(extract_address_codes()).alias("code")
    ).distinct()


def get_member_states(audience: DataFrame) -> DataFrame:
    """Return the ``state`` of each member whose addresses resolve to exactly one state."""
    return (
        audience.select("member_id", extract_address_state().alias("named"))
        .groupBy("member_id")
        .agg(F.min("named").alias("state"), F.max("named").alias("last_state"))
        .filter(F.col("state") == F.col("last_state"))
        .drop("last_state")
    )
