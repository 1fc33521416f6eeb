"""Time buckets that follow UTC whatever the session time zone is.

``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``; these work
on microseconds since the epoch instead, so a day is always a UTC day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_start(date: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(date), "month")


def hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def micros_literal(value: dt.datetime | dt.date) -> int:
    """Microseconds since the epoch of a UTC instant, or of midnight UTC of a date."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    else:
        delta = value - dt.date(1970, 1, 1)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def timestamp_literal(value: dt.datetime | dt.date) -> Column:
    """A timestamp literal for a UTC instant that does not depend on the session zone."""
    return F.timestamp_micros(F.lit(micros_literal(value)))
