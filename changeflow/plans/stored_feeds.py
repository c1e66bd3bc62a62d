"""Travel feeds stored by flight key, so that what joins them on it needn't move them again.

Three jobs a day that each match bookings with flights would shuffle both feeds three times. Here the feeds are
written once as bucketed tables: equal flight keys lie in the same part of each, and Spark joins part with part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changeflow.plans.travel import (
    ASOF_COLUMNS, BOOKING_FIELDS, RANK_BOOKING, RANK_FLIGHT, STATUS_FIELDS, TravelLogs, airport_lookup, enrich_with_airports,
    passenger_records, record_time, status_records,
)

PARTS = 12


def store_by_flight(logs: TravelLogs, name: str, path: str, parts: int = PARTS) -> None:
    """Write passenger flights, bookings and status updates as tables ``<name>_<feed>`` under ``path``.

    Each holds every valid record once, with all its fields and its effective time. All are split by ``flight_key``
    into the same number of ``parts``; take about as many as a join on the cluster should have tasks.
    """
    feeds = {
        "flights": passenger_records(logs),
        "bookings": status_records(logs.bookings, BOOKING_FIELDS),
        "flight_status_updates": status_records(logs.status_updates, ("eventId", "flightNumber", "departureDate", *STATUS_FIELDS)),
    }
    for feed, records in feeds.items():
        # Split the same way before writing, so each part is one file.
        (records.repartition(parts, "flight_key").write.bucketBy(parts, "flight_key").sortBy("flight_key")
         .option("path", f"{path}/{feed}").saveAsTable(f"{name}_{feed}"))


def stored_places(spark: SparkSession, name: str, parts: int = PARTS) -> DataFrame:
    """(feed, partition, offset, flight_key, part) of every stored record; ``part`` is where it lies."""
    part = F.pmod(F.hash("flight_key"), F.lit(parts)).alias("part")
    return reduce(DataFrame.unionByName, [
        spark.table(f"{name}_{feed}").select(F.lit(feed).alias("feed"), "partition", "offset", "flight_key", part)
        for feed in ("flights", "bookings", "flight_status_updates")])


def stored_booking_flight_asof(spark: SparkSession, name: str, logs: TravelLogs) -> DataFrame:
    """``booking_flight_asof`` from the stored tables. Neither flights nor bookings are shuffled; airports come from ``logs``."""
    order = Window.partitionBy("flight_key").orderBy("since")
    versions = spark.table(f"{name}_flights").select(
        "flight_key", record_time(RANK_FLIGHT).alias("since"), F.col("partition").alias("flight_partition"),
        F.col("offset").alias("flight_offset"), "departureAirport", "arrivalAirport",
    ).withColumn("until", F.lead("since").over(order))
    bookings = spark.table(f"{name}_bookings").withColumn("at", record_time(RANK_BOOKING))
    in_force = (F.col("at") > F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    matched = bookings.join(versions, "flight_key").where(in_force)
    return enrich_with_airports(matched, airport_lookup(logs)).select(*ASOF_COLUMNS)
