"""Reporting periods and date/time arithmetic.

The sources store wall-clock timestamps without a time zone. Everything here stays in `timestamp_ntz`, because
`lit(datetime)`, `date_trunc` and `timestamp_diff` use the session time zone and would shift timestamps
near a daylight-saving transition.
"""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    dayofmonth,
    element_at,
    expr,
    lit,
    split,
    trunc,
)

# Cutoff times for dashboard periods on the reporting date.
MIDNIGHT = time(0, 0, 0)
LAST_MINUTE = time(23, 59, 0)
LAST_SECOND = time(23, 59, 59)

EPOCH = datetime(1970, 1, 1)

# Month names for chart labels, by language.
MONTH_NAMES = {
    "en": "January February March April May June July August September October November December",
    "es": "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
}


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


@dataclass(frozen=True)
class Period:
    """An inclusive time range from `start` to `end`. Open-ended if `end` is None."""

    start: datetime
    end: datetime | None

    def contains(self, column: str) -> Column:
        """Check whether a timestamp falls within the period; null if the timestamp is null."""
        from_start = col(column) >= timestamp_ntz_literal(self.start)
        return (
            from_start
            if self.end is None
            else from_start & (col(column) <= timestamp_ntz_literal(self.end))
        )


def trailing_days(as_of: date, days: int, until: time | None = LAST_SECOND) -> Period:
    """Return the period from midnight `days` before `as_of` to `until` on `as_of`, spanning `days + 1` dates."""
    if days < 0:
        raise ValueError(f"a look-back cannot be negative, got {days} days")
    start = datetime.combine(as_of - timedelta(days=days), MIDNIGHT)
    return Period(start, None if until is None else datetime.combine(as_of, until))


def full_months(as_of: date, months: int) -> Period:
    """Return the period covering the last `months` complete calendar months before `as_of`."""
    if months < 1:
        raise ValueError(f"at least one month is needed, got {months}")
    year, month = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    end = datetime(as_of.year, as_of.month, 1) - timedelta(microseconds=1)
    return Period(datetime(year, month + 1, 1), end)


def day_of(column: str) -> Column:
    """Return the date of a timestamp."""
    return col(column).cast("date")


def week_of(column: str) -> Column:
    """Return the Monday on or before a timestamp."""
    return trunc(day_of(column), "week")


def month_of(column: str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(day_of(column), "month")


def months_apart(start: Column, end: Column) -> Column:
    """Count the month boundaries between two dates; negative if the dates are reversed."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds between two timestamps as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def month_day_label(day: Column, language: str = "en") -> Column:
    """Format a date as a chart label such as `March 1`, or `marzo 1` in Spanish."""
    if language not in MONTH_NAMES:
        raise ValueError(
            f"no month names for language {language!r}; choose from {sorted(MONTH_NAMES)}"
        )
    month_name = element_at(split(lit(MONTH_NAMES[language]), " "), F.month(day))
    return concat_ws(" ", month_name, dayofmonth(day).cast("string"))
