"""Wall-clock time helpers for TIMESTAMP_NTZ columns.

All times in this library are local wall-clock readings with no zone.  These
helpers work on the date parts directly, so results never depend on the
session time zone or on daylight-saving gaps (02:30 on a spring-forward day
stays 02:30).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(c: str | Column) -> Column:
    """The timestamp truncated to the start of its hour."""
    ts = _col(c)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def day_start(c: str | Column) -> Column:
    """The timestamp truncated to midnight."""
    ts = _col(c)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.lit(0), F.lit(0), F.lit(0)
    )


def month_start(c: str | Column) -> Column:
    """The timestamp truncated to the first instant of its month."""
    ts = _col(c)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )


def wall_clock_seconds(c: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    ts = _col(c)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return (
        days * 86400
        + F.hour(ts).cast("long") * 3600
        + F.minute(ts).cast("long") * 60
        + F.second(ts).cast("long")
    )
