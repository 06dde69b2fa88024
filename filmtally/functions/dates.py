"""Calendar values from epoch seconds, in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
#: 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(seconds: Column | str) -> Column:
    """The UTC calendar date of an epoch-seconds value; null outside the years
    1 to 9999, as for a time given in microseconds."""
    s = _col(seconds)
    date = F.date_from_unix_date(((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int"))
    return F.when(s.between(FIRST_SECOND, LAST_SECOND), date)


def utc_month(seconds: Column | str) -> Column:
    """The first day of the UTC calendar month of an epoch-seconds value."""
    return F.trunc(utc_date(seconds), "month")


def utc_year(seconds: Column | str) -> Column:
    return F.year(utc_date(seconds))


def timestamp_utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return utc_date(F.unix_seconds(_col(ts)))
