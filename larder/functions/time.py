"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names with Sunday as day 0, as the order extracts number them.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a zoned timestamp, whatever the session zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(SECONDS_PER_DAY * 1_000_000))
    return F.date_from_unix_date(days.cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a zoned timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_timestamp(text: str) -> Column:
    """A timestamp literal written as 'yyyy-MM-dd HH:mm:ss', read in UTC."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(int(moment.timestamp()) * 1_000_000))


def date_key(d: str | Column) -> Column:
    """yyyyMMdd as int."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_name(dow: str | Column, names=WEEKDAY_NAMES, default: str | None = None) -> Column:
    """Name for weekday 0..6 (Sunday first), else ``default``."""
    dow = _col(dow)
    out = None
    for i, name in enumerate(names):
        cond = dow == F.lit(i)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(default).cast("string"))
