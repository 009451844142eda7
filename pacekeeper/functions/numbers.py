"""Column helpers for percentages and rounding."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, places: int) -> Column:
    """Round the scaled double with ties to even. Adding zero normalizes -0.0 to 0.0."""
    scale = 10**places
    return F.rint(value * scale) / scale + 0.0


def round_half_away(value: Column, places: int) -> Column:
    """Round the scaled double with ties away from zero."""
    scale = 10**places
    return F.round(value * scale) / scale + 0.0


def report_percent(part: Column | str, total: Column | str) -> Column:
    """Compute a two-decimal percentage for reports, or null if ``total`` is null or zero."""
    return round_half_even(F.try_divide(part, total) * 100, 2)


def percent_of_goal(actual: Column | str, goal: str) -> Column:
    """Compute the unrounded percentage of a target or contract; null unless it is positive."""
    return F.when(F.col(goal) > 0, F.try_divide(actual, goal) * 100)


def meets_min_ratio(part: Column, total: Column, min_ratio: Fraction) -> Column:
    """Test ``part / total >= min_ratio`` in integer arithmetic, so boundary values are included."""
    return (
        part.cast("bigint") * min_ratio.denominator
        >= total.cast("bigint") * min_ratio.numerator
    )


def add_known(one: str, other: str) -> Column:
    """Add two columns, ignoring nulls. The result is null only if both are null."""
    return F.coalesce(F.col(one) + F.col(other), one, other)


def try_parse_long(text: Column) -> Column:
    """Parse a string as a 64-bit integer, or return null if it is malformed or overflows."""
    return text.try_cast("bigint")


def is_finite(value: Column | str) -> Column:
    """Return true for finite values. Spark orders NaN above infinity, so one test excludes both."""
    return F.abs(value) < float("inf")
