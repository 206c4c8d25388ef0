"""Zone-free time arithmetic on wall-clock ``timestamp_ntz`` values.

Subtracting two ``timestamp_ntz`` values gives a day-time interval that
does not depend on the session time zone, unlike ``timestampdiff`` and
``date_trunc`` on such values (a daylight-saving gap can shift those by
an hour).  Spans are therefore taken from the interval.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole 24-hour periods from start to end, truncated toward zero.

    Negative when end precedes start; null when either is null.
    """
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("bigint")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Exact seconds from start to end as decimal(20,6)."""
    interval = (_col(end) - _col(start)).cast("interval second")
    return interval.cast("decimal(20,6)")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Hours from start to end as a double."""
    return seconds_between(start, end).cast("double") / F.lit(3600.0)


def calendar_date(ts: str | Column) -> Column:
    """The calendar date of a wall-clock time."""
    return _col(ts).cast("date")


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a wall-clock time or date."""
    return F.trunc(_col(ts).cast("date"), "month")


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months between two month starts, as int."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")
