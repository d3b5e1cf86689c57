"""Calendar helpers that do not depend on the session time zone.

A timestamp is an instant; its UTC date is found from the epoch seconds, so
``day`` and ``month`` are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / _SECONDS_PER_DAY).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """The UTC calendar month of an instant, written 'YYYY-MM'."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / 1_000_000
