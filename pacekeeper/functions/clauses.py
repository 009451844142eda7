"""Parse and update the throttle clauses in a campaign's targeting rule.

A clause matches the members whose age in days, modulo a number, satisfies a comparison with a
threshold. Analysts call that threshold the campaign's *datediff*. With the usual modulus of 100, a
datediff of N excludes about N percent of the audience.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacekeeper.functions.numbers import try_parse_long

# Throttle clause syntax in the targeting language, and the report label for a rule with
# conflicting thresholds. With (?d), the dot matches every character except a line feed.
CLAUSE_PREFIX = "DateDiffDays("
CLAUSE_PATTERN = (
    r'(?d)(?<lead>DateDiffDays\(PatientAnswer\("Required.DateOfBirth"\), GetDate\(\)\)'
    r"%(\d+)\s*([<>]=?)\s*)(\d+)"
)
CONFLICT_LABEL = "multiple datediffs"

# The pacing formula assumes that every clause uses this modulus.
DEFAULT_MODULUS = 100

_MODULUS_GROUP = 2
_COMPARISON_GROUP = 3
_THRESHOLD_GROUP = 4


def extract_moduli(rule: str) -> Column:
    """Extract the modulus of each clause as a string."""
    return _extract_clause_group(rule, _MODULUS_GROUP)


def extract_operators(rule: str) -> Column:
    """Extract the comparison operator of each clause: <, <=, > or >=."""
    return _extract_clause_group(rule, _COMPARISON_GROUP)


def extract_thresholds(rule: str) -> Column:
    """Extract the threshold of each clause as a string. A null rule yields an empty array."""
    return _extract_clause_group(rule, _THRESHOLD_GROUP)


def _extract_clause_group(rule: str, group: int) -> Column:
    return F.regexp_extract_all(
        F.coalesce(rule, F.lit("")), F.lit(CLAUSE_PATTERN), group
    )


def datediff_kind(thresholds: Column) -> Column:
    """Classify the output of ``extract_thresholds``: 'none', 'single', 'repeated' or 'conflict'."""
    return (
        F.when(has_conflicting_thresholds(thresholds), "conflict")
        .when(F.size(thresholds) > 1, "repeated")
        .when(F.size(thresholds) == 1, "single")
        .otherwise("none")
    )


def has_conflicting_thresholds(thresholds: Column) -> Column:
    """Return true if a rule's ``thresholds`` differ as strings, so 5 and 05 conflict."""
    return F.size(F.array_distinct(thresholds)) > 1


def datediff_value(thresholds: Column) -> Column:
    """Parse a rule's datediff: 0 if ``thresholds`` is empty, null on conflict or overflow."""
    return F.when(
        ~has_conflicting_thresholds(thresholds),
        try_parse_long(_first_or_zero(thresholds)),
    )


def datediff_label(thresholds: Column) -> Column:
    """Format the datediff for reports. Leading zeros are stripped only for single-clause rules."""
    first = _first_or_zero(thresholds)
    return (
        F.when(has_conflicting_thresholds(thresholds), CONFLICT_LABEL)
        .when(F.size(thresholds) > 1, first)
        .otherwise(F.regexp_replace(first, r"\A0+(?=\d)", ""))
    )


def _first_or_zero(thresholds: Column) -> Column:
    return F.coalesce(F.get(thresholds, 0), F.lit("0"))


def clauses(rule: str) -> Column:
    """Parse each clause into a (modulus, comparison, threshold) struct; overflows become null."""
    raw_clauses = F.arrays_zip(
        extract_moduli(rule).alias("modulus"),
        extract_operators(rule).alias("comparison"),
        extract_thresholds(rule).alias("threshold"),
    )
    return F.transform(
        raw_clauses,
        lambda clause: F.struct(
            try_parse_long(clause["modulus"]).alias("modulus"),
            clause["comparison"].alias("comparison"),
            try_parse_long(clause["threshold"]).alias("threshold"),
        ),
    )


def is_evaluable(clause: Column) -> Column:
    """Return true if a clause has a positive modulus and both of its numbers fit in 64 bits."""
    return (clause["modulus"] > 0) & clause["threshold"].isNotNull()


def evaluate_clause(clause: Column, age_in_days: Column) -> Column:
    """Return whether a member of the given age matches the clause, or null if either is unknown."""
    remainder = F.try_mod(age_in_days, clause["modulus"])
    threshold = clause["threshold"]
    return (
        F.when(remainder < threshold, clause["comparison"].startswith("<"))
        .when(remainder > threshold, clause["comparison"].startswith(">"))
        .when(remainder == threshold, clause["comparison"].endswith("="))
    )


def replace_threshold(rule: str, threshold: str) -> Column:
    """Replace the threshold in every clause, leaving the rest of the rule unchanged."""
    replacement = F.concat(F.lit("${lead}"), F.col(threshold).cast("string"))
    return F.regexp_replace(rule, F.lit(CLAUSE_PATTERN), replacement)
