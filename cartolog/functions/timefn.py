"""Calendar buckets of UTC instants (the session must be in UTC, see ``session.use_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_of(ts: Column) -> Column:
    """First instant of the instant's calendar month."""
    return F.date_trunc("month", ts)


def year_of(ts: Column) -> Column:
    """Calendar year of the instant."""
    return F.year(ts)


def months_between_whole(start_month: Column, end_month: Column) -> Column:
    """Whole calendar months from one month start to another (int)."""
    return ((F.year(end_month) - F.year(start_month)) * 12 + F.month(end_month) - F.month(start_month)).cast("int")


def month_index(ts: Column) -> Column:
    """Months since January of year 0: consecutive months differ by one."""
    return (F.year(ts) * 12 + F.month(ts) - 1).cast("int")
