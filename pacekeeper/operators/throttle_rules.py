"""Validate throttle rules against the assumptions of the pacing formula."""

import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_dimension
from pacekeeper.cluster.scratch import materialized
from pacekeeper.cluster.timeline import with_running_aggregate
from pacekeeper.functions import clauses
from pacekeeper.functions.numbers import try_parse_long
from pacekeeper.operators.members import get_member_ages

_AGES_PER_BUCKET = 1024


def lint_rules(monitor_output: DataFrame) -> DataFrame:
    """Count the distinct rules that violate the formula's assumptions, per campaign and ``problem``."""
    thresholds = clauses.extract_thresholds("datediffs")
    prefix_count = F.regexp_count("datediffs", F.lit(re.escape(clauses.CLAUSE_PREFIX)))
    checks = {
        "missing": F.col("datediffs").isNull(),
        "unread_clause": prefix_count > F.size(thresholds),
        "conflict": clauses.has_conflicting_thresholds(thresholds),
        "reversed": F.exists(
            clauses.extract_operators("datediffs"), lambda op: op.startswith("<")
        ),
        "other_modulus": F.exists(
            clauses.extract_moduli("datediffs"),
            lambda modulus: ~try_parse_long(modulus).eqNullSafe(
                clauses.DEFAULT_MODULUS
            ),
        ),
    }
    problems = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return (
        _get_distinct_rules(monitor_output)
        .select("campaign", F.explode(problems).alias("problem"))
        .groupBy("campaign", "problem")
        .agg(F.count("*").alias("rule_texts"))
    )


def _get_distinct_rules(monitor_output: DataFrame) -> DataFrame:
    return (
        monitor_output.dropna(subset="campaign")
        .select("campaign", "datediffs")
        .distinct()
    )


def count_admitted_audience(
    monitor_output: DataFrame, audience: DataFrame, as_of_date: date
) -> DataFrame:
    """Count the members of known age that each campaign's clauses admit on ``as_of_date``.

    Clauses are never joined to individual members. Each clause splits the residues of its modulus
    at a cutoff (``cut``), and the members at or below it are counted from an age histogram.
    """
    age_histogram = materialized(
        get_member_ages(audience, as_of_date)
        .groupBy("age")
        .count()
        .toDF("age", "members")
    )
    total_members, max_age = (
        age_histogram.agg(F.sum("members"), F.max("age")).fillna(0).first()
    )

    comparison = F.col("comparison")
    cutoff = F.col("threshold") - comparison.isin("<", ">=").cast("int")
    evaluable_clauses = materialized(
        _get_distinct_rules(monitor_output)
        .select("campaign", F.explode(clauses.clauses("datediffs")).alias("clause"))
        .filter(clauses.is_evaluable(F.col("clause")))
        .select("campaign", "clause.*")
        .distinct()
        # Cap the modulus, since all moduli above the maximum age are equivalent.
        .withColumn("cycle", F.least("modulus", F.lit(max_age + 1)))
        .withColumn("cut", F.least(cutoff, F.col("cycle") - 1))
    )
    cutoff_counts = _count_members_up_to_cutoff(
        evaluable_clauses.select("cycle", "cut").distinct(), age_histogram, max_age
    )
    admitted = F.when(comparison.startswith("<"), F.col("low")).otherwise(
        total_members - F.col("low")
    )
    return join_dimension(
        evaluable_clauses, materialized(cutoff_counts), ["cycle", "cut"]
    ).select(
        "campaign",
        "modulus",
        "comparison",
        "threshold",
        admitted.alias("admitted_members"),
        (F.try_divide(admitted, F.lit(total_members)) * 100).alias("admitted_pct"),
    )


def _count_members_up_to_cutoff(
    cutoffs: DataFrame, age_histogram: DataFrame, max_age: int
) -> DataFrame:
    """Count the members whose age modulo ``cycle`` is at most ``cut``, as column ``low``.

    The matching ages form one range per cycle. Each range is counted as the difference between
    the cumulative member counts at its two endpoints.
    """
    start = F.col("start")
    endpoints = F.array(
        F.struct((start + F.col("cut")).alias("age"), F.lit(1).alias("sign")),
        F.struct((start - 1).alias("age"), F.lit(-1).alias("sign")),
    )
    range_starts = F.explode(F.sequence(F.lit(0), F.lit(max_age), "cycle"))
    endpoint_rows = cutoffs.withColumn("start", range_starts).select(
        "cycle", "cut", F.inline(endpoints)
    )
    cumulative_counts = with_running_aggregate(
        endpoint_rows.unionByName(age_histogram, allowMissingColumns=True),
        "up_to_age",
        F.sum,
        F.zeroifnull("members"),
        keys=[],
        position=F.col("age"),
        stretch=_AGES_PER_BUCKET,
    )
    return (
        cumulative_counts.dropna(subset="sign")
        .groupBy("cycle", "cut")
        .agg(F.sum(F.col("sign") * F.col("up_to_age")).alias("low"))
    )
