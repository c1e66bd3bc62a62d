"""Typed dates and instants from the string times the feeds carry.

Times arrive as UTC instants (``...Z``), zoneless date-times (read as UTC), or time-only
``HH:mm:ss`` values that belong to a date given elsewhere. Parsing never depends on the
session time zone, and anything unreadable gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_RE = r"^\d{4}-\d{2}-\d{2}$"
TIME_ONLY_RE = r"^\d{2}:\d{2}:\d{2}(\.\d+)?$"
DATE_TIME_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"
ZONED_RE = r"(Z|[+-]\d{2}:?\d{2})$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_date(col: Column | str) -> Column:
    """A ``YYYY-MM-DD`` string as a date; blank, malformed or impossible dates give null."""
    c = _c(col)
    return F.when(c.rlike(DATE_RE), F.try_to_date(c, "yyyy-MM-dd"))


def utc_instant(col: Column | str) -> Column:
    """A date-time string as a timestamp: a zone suffix is honoured, zoneless means UTC."""
    c = _c(col)
    text = F.when(c.rlike(ZONED_RE), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(DATE_TIME_RE), F.try_to_timestamp(text))


def is_time_only(col: Column | str) -> Column:
    return _c(col).rlike(TIME_ONLY_RE)


def instant_on(col: Column | str, date: Column) -> Column:
    """A time-only string placed on ``date`` (UTC), or a full date-time read by utc_instant."""
    c = _c(col)
    on_date = F.try_to_timestamp(
        F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit("T"), c, F.lit("Z"))
    )
    return F.when(is_time_only(c), F.when(date.isNotNull(), on_date)).otherwise(utc_instant(c))


def flight_instants(departure_date: Column, departure_time: Column, arrival_time: Column):
    """``(departure_date, departure_ts, arrival_ts)`` of a flight record.

    A time-only arrival that falls before the departure moves to the next day.
    """
    d = iso_date(departure_date)
    dep = instant_on(departure_time, d)
    arr_raw = instant_on(arrival_time, d)
    arr = F.when(
        is_time_only(arrival_time) & dep.isNotNull() & (arr_raw < dep),
        arr_raw + F.expr("INTERVAL 1 DAY"),
    ).otherwise(arr_raw)
    return d, dep, arr
