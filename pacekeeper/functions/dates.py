"""Date arithmetic for yyyyMMdd date keys and ``timestamp_ntz`` values.

These functions do not depend on the system clock or the session time zone, and do not raise on
malformed keys.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the unit of ``epoch_micros``.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Business hours are Monday to Friday, 09:00 to 17:00.
BUSINESS_WEEKDAYS = range(0, 5)
BUSINESS_HOURS = range(9, 17)

_EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar days. It is empty if ``last`` precedes ``first``."""

    first: date
    last: date

    @classmethod
    def month_of(cls, day: date) -> Period:
        """Return the full calendar month containing ``day``."""
        days_in_month = calendar.monthrange(day.year, day.month)[1]
        return cls(day.replace(day=1), day.replace(day=days_in_month))

    @classmethod
    def month_to_date(cls, day: date) -> Period:
        """Return the range from the start of the month up to, but excluding, ``day``."""
        return cls(day.replace(day=1), day - timedelta(days=1))

    @classmethod
    def rest_of_month(cls, day: date) -> Period:
        """Return the range from ``day`` through the end of its month."""
        return cls(day, cls.month_of(day).last)

    @classmethod
    def weeks_before(cls, day: date, weeks: int) -> Period:
        """Return the given number of full weeks ending the day before ``day``."""
        return cls(day - timedelta(weeks=weeks), day - timedelta(days=1))

    def __str__(self) -> str:
        return f"{self.first} to {self.last}"

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def days(self) -> list[date]:
        """Return every date in the range, in ascending order."""
        return [self.first + timedelta(days=offset) for offset in range(len(self))]

    def holds(self, datekey: str = "datekey") -> Column:
        """Test if a date key is in range. Literal bounds allow file and partition pruning."""
        return F.col(datekey).between(
            date_to_datekey(self.first), date_to_datekey(self.last)
        )


def date_to_datekey(day: date) -> int:
    """Convert a Python date to a yyyyMMdd key."""
    return day.year * 10_000 + day.month * 100 + day.day


def last_business_hours(as_of: datetime, count: int) -> list[datetime]:
    """Return the starts of the last ``count`` business hours ended by ``as_of``, oldest first."""
    hours: list[datetime] = []
    start = as_of.replace(minute=0, second=0, microsecond=0)
    while len(hours) < count:
        start -= timedelta(hours=1)
        if start.weekday() in BUSINESS_WEEKDAYS and start.hour in BUSINESS_HOURS:
            hours.append(start)
    return hours[::-1]


def to_datekey(day: Column | str) -> Column:
    """Convert a date column to a yyyyMMdd key."""
    return to_month_key(day) * 100 + F.dayofmonth(day)


def to_month_key(day: Column | str) -> Column:
    """Convert a date or timestamp column to a yyyyMM key."""
    return F.year(day) * 100 + F.month(day)


def month_bounds(day: Column | str) -> tuple[Column, Column]:
    """Return the date keys of the first and last day of a date's month."""
    return to_datekey(F.trunc(day, "month")), to_datekey(F.last_day(day))


def month_key(datekey: str = "datekey") -> Column:
    """Extract the yyyyMM part of a date key."""
    return F.expr(f"cast({datekey} div 100 as int)")


def is_valid_datekey(datekey: str = "datekey") -> Column:
    """Return true if the key has eight digits and is a valid date, or null for a null key."""
    return F.expr(
        f"{datekey} between 10000101 and 99991231"
        f" and {datekey} div 100 % 100 between 1 and 12"
        f" and {datekey} % 100 between 1 and day(last_day({_month_start_sql(datekey)}))"
    )


def datekey_to_date(datekey: str = "datekey") -> Column:
    """Convert a date key to a date, or null if the key is invalid."""
    day = F.expr(f"date_add({_month_start_sql(datekey)}, {datekey} % 100 - 1)")
    return F.when(is_valid_datekey(datekey), day)


def _month_start_sql(datekey: str) -> str:
    """Build SQL for the first day of a key's month. Unlike ``make_date``, it never raises."""
    months = f"({datekey} div 10000 - 1970) * 12 + {datekey} div 100 % 100 - 1"
    return f"add_months(date '1970-01-01', cast({months} as int))"


def timestamp_ntz_literal(value: datetime | date) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(timestamp: str) -> Column:
    """Return wall-clock microseconds since the epoch, unaffected by daylight saving time."""
    return F.expr(
        f"({timestamp} - timestamp_ntz '{_EPOCH}') div interval '0.000001' second"
    )


def time_slot(timestamp: str, slot_micros: int) -> Column:
    """Return the timestamp's slot index, counting ``slot_micros``-long slots from the epoch."""
    return floor_div(epoch_micros(timestamp), slot_micros)


def datetime_to_hour_slot(value: datetime) -> int:
    """Convert a Python datetime to its hour slot, matching ``time_slot(..., HOUR)``."""
    return (value - _EPOCH) // timedelta(hours=1)


def hour_slot_start(slot: Column) -> Column:
    """Return the start timestamp of an hour slot."""
    return timestamp_ntz_literal(_EPOCH) + slot * F.expr("interval '1' hour")


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
