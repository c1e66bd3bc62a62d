"""Batch jobs that write: each sink is a table of records with the key its readers look up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.jobs import products, travel


def write_keyed(records: DataFrame, key: str, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write ``records`` as (key, value), the shape of the feeds, with ``key`` copied from that column."""
    keyed = records.select(F.col(key).cast("string").alias("key"), F.struct("*").alias("value"))
    keyed.write.format(fmt).mode(mode).save(path)


def write_products(spark: SparkSession, base_dir: str, path: str, mode: str = "errorifexists", **times: str) -> None:
    """The current product documents, keyed by productSku; ``as_of`` sets their computedAt."""
    write_keyed(products.product_full_context(spark, base_dir, **times), "productSku", path, mode=mode)


def notification_record(notes: DataFrame) -> DataFrame:
    """Notifications in the nested record that their consumers read, after a ``key`` column with the userId."""
    user = F.struct("userId", "notificationId", "email", "phoneNumber", "deviceID", "preferredLanguage", "contactPreference")
    flight = F.struct("flightNumber", "departureDate", "flightClass", "flightStatus", "newDepartureTime",
                      "newArrivalTime", "delayMinutes", "departureAirport", F.col("arrivalAirport").alias("arrivalAirportName"))
    return notes.select(F.col("userId").alias("key"), F.struct(
        "notificationId", user.alias("userDetails"), flight.alias("flightDetails"), "seatNumber", "reservationCode", "remarks").alias("value"))


def write_notifications(spark: SparkSession, base_dir: str, path: str, mode: str = "errorifexists") -> None:
    """All traveller notifications as nested records, keyed by userId."""
    notification_record(travel.flight_notifications(spark, base_dir)).write.mode(mode).parquet(path)


def write_gate_changes(spark: SparkSession, base_dir: str, path: str, mode: str = "errorifexists") -> None:
    """All notices of changed gates and departure times, keyed by userId."""
    write_keyed(travel.gate_change_notifications(spark, base_dir), "userId", path, mode=mode)


def write_rejects(spark: SparkSession, base_dir: str, path: str, mode: str = "errorifexists") -> None:
    """The rejected records of all feeds with their reasons, in one folder for products and one for travel."""
    products.product_feed_quarantine(spark, base_dir).write.mode(mode).parquet(f"{path}/products")
    travel.travel_feed_quarantine(spark, base_dir).write.mode(mode).parquet(f"{path}/travel")
