"""Keys and expiry of the travel feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeflow.functions.times import iso_date

# How long a flight's bookings stay in the store after 00:00 UTC of its departure date.
DEFAULT_RETENTION_DAYS = 2


def flight_key(prefix: str = "value") -> Column:
    """``departureDate '_' flightNumber`` from a record value; null if either part is null."""
    p = f"{prefix}." if prefix else ""
    return F.concat(F.col(f"{p}departureDate"), F.lit("_"), F.col(f"{p}flightNumber"))


def expires_at(departure_date: Column, retention_days: int = DEFAULT_RETENTION_DAYS) -> Column:
    """00:00 UTC of the departure date plus the retention; null (always expired) if invalid."""
    d = iso_date(departure_date)
    return F.to_timestamp(d) + F.make_interval(days=F.lit(retention_days))
