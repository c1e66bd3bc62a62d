"""The travel job: flights, bookings and status updates turned into traveller notifications.

Passenger flights are enriched with airport records from the replicated airport table. Each
booking meets the flight version current when it arrived (an as-of join), joins the per-flight
booking store, and is notified once; each status update fans out to every booking live on its
flight at that moment.

All three event feeds are ordered on one time line per flight key by
``seq = (eff_ts, rank, partition, offset)``: ``eff_ts`` is the running maximum of ``ts`` per
record key in offset order, and ``rank`` puts flights before bookings before status updates.
The time line is one shuffle by flight key; the as-of join, the status in force and the booking
versions are window functions over it, and the status fan-out is a join that reuses the same
partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.ids import uuid7
from changeflow.functions.keys import expires_at, flight_key
from changeflow.functions.localize import localized_airport
from changeflow.functions.times import flight_instants, utc_instant
from changeflow.operators.changelog import latest_per_key, with_eff_ts_distinct, with_eff_ts_split
from changeflow.operators.joins import bounded
from changeflow.operators.quarantine import quarantine, valid_records
from changeflow.schemas import BOOKING, FEED_VALUES, LIVE_BOOKING_STATUS, TRAVEL_FEEDS
from changeflow.sources.logs import Feeds, distinct_records

DEFAULT_AS_OF = "2024-06-01T00:00:00Z"

# The airport table is global and bounded (a few thousand codes); beyond this many rows the
# lookup falls back to a shuffle join instead of a broadcast.
AIRPORT_BROADCAST_LIMIT = 100_000

FLIGHT_FIELDS = tuple(f.name for f in FEED_VALUES["flights"].fields)
BOOKING_FIELDS = tuple(f.name for f in BOOKING.fields)
STATUS_FIELDS = ("status", "newDepartureTime", "newArrivalTime", "delayMinutes", "remarks")

RANK_FLIGHT, RANK_BOOKING, RANK_STATUS = 0, 1, 2


@dataclass(frozen=True)
class TravelLogs:
    """The valid records of the travel feeds (replays not yet removed)."""

    airports: DataFrame
    flights: DataFrame
    bookings: DataFrame
    status_updates: DataFrame
    departures: DataFrame
    baggage: DataFrame
    _memo: dict = field(default_factory=dict, compare=False, repr=False)

    def memo(self, name: str, build):
        """Build a shared subplan once per instance, so branches of one query reuse it."""
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "TravelLogs":
        feeds = Feeds(spark, base_dir)
        return cls.from_logs({f: feeds.log(f) for f in TRAVEL_FEEDS})

    @classmethod
    def from_logs(cls, logs: dict[str, DataFrame]) -> "TravelLogs":
        v = {f: valid_records(logs[f], f) for f in TRAVEL_FEEDS}
        return cls(
            v["airports"], v["flights"], v["bookings"], v["flight_status_updates"],
            v["departure_updates"], v["baggage_scans"],
        )


def record_time(rank: int) -> Column:
    """The place of a record on its flight's time line: records of equal time come by feed, then by offset."""
    return F.struct(
        F.col("eff_ts"), F.lit(rank).alias("rank"), F.col("partition"), F.col("offset")
    )


# ---- airports and flights -------------------------------------------------------------------


def current_airports(logs: TravelLogs) -> DataFrame:
    """Latest airport record per airportCode (the record key), deletes applied."""

    def build():
        latest = latest_per_key(logs.airports.select("key", "value", "offset"), ["key"])
        return latest.select(F.col("key").alias("airportCode"), F.col("value").alias("airport"))

    return logs.memo("current_airports", build)


def airport_lookup(logs: TravelLogs) -> DataFrame:
    """The airport table, marked for broadcast once its size has been checked."""
    return logs.memo(
        "airport_lookup", lambda: bounded(current_airports(logs), AIRPORT_BROADCAST_LIMIT)[0]
    )


def _flight_records(logs: TravelLogs) -> DataFrame:
    """Valid flight records with value, one per record, with eff_ts and flight_key."""

    def build():
        timed = with_eff_ts_distinct(logs.flights)
        return timed.where(F.col("value").isNotNull()).select(
            "partition", "offset", flight_key().alias("flight_key"),
            *[F.col(f"value.{f}").alias(f) for f in FLIGHT_FIELDS],
            "ts", "eff_ts",
        )

    return logs.memo("flight_records", build)


PASSENGER_COLUMNS = ("partition", "offset", "flight_key", *FLIGHT_FIELDS, "ts")


def passenger_flights(logs: TravelLogs) -> DataFrame:
    """Flight records of passenger flights only, with the flight key derived from the value."""
    return (
        _flight_records(logs).where(F.col("flightCategory") == "PASSENGER")
        .select(*PASSENGER_COLUMNS)
    )


def enrich_with_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add departureAirportInfo and arrivalAirportInfo; unknown codes give null, never a drop.

    ``airports`` (airportCode, airport) is joined as given; mark it for broadcast beforehand
    only if its size is known to be small.
    """
    dep = airports.select(F.col("airportCode").alias("_dep"),
                          F.col("airport").alias("departureAirportInfo"))
    arr = airports.select(F.col("airportCode").alias("_arr"),
                          F.col("airport").alias("arrivalAirportInfo"))
    return (
        flights.join(dep, flights["departureAirport"] == dep["_dep"], "left")
        .join(arr, F.col("arrivalAirport") == arr["_arr"], "left")
        .drop("_dep", "_arr")
    )


def passenger_records(logs: TravelLogs) -> DataFrame:
    return _flight_records(logs).where(F.col("flightCategory") == "PASSENGER")


def flights_with_airports(logs: TravelLogs) -> DataFrame:
    """Passenger flight records enriched with their departure and arrival airport records."""
    return enrich_with_airports(passenger_flights(logs), airport_lookup(logs))


def latest_flights(logs: TravelLogs) -> DataFrame:
    """Latest passenger version of every flight key, by (eff_ts, partition, offset)."""
    latest = passenger_records(logs).groupBy("flight_key").agg(
        F.max_by(F.struct(*PASSENGER_COLUMNS), F.struct("eff_ts", "partition", "offset")).alias("_r")
    )
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in PASSENGER_COLUMNS])


def current_flights(logs: TravelLogs) -> DataFrame:
    """The latest passenger version of every flight with its airport records."""
    return enrich_with_airports(latest_flights(logs), airport_lookup(logs))


def flight_times_normalized(logs: TravelLogs) -> DataFrame:
    """Typed departure date and instants for every valid flight record."""
    recs = distinct_records(logs.flights.where(F.col("value").isNotNull()))
    d, dep, arr = flight_instants(
        F.col("value.departureDate"), F.col("value.departureTime"), F.col("value.arrivalTime")
    )
    return recs.select(
        "partition", "offset", d.alias("departure_date"), dep.alias("departure_ts"),
        arr.alias("arrival_ts"),
    )


# ---- bookings -------------------------------------------------------------------------------


def _booking_records(logs: TravelLogs) -> DataFrame:
    def build():
        timed = with_eff_ts_distinct(logs.bookings)
        return timed.where(F.col("value").isNotNull()).select(
            "partition", "offset", flight_key().alias("flight_key"),
            *[F.col(f"value.{f}").alias(f) for f in BOOKING_FIELDS],
            "ts", "eff_ts",
        )

    return logs.memo("booking_records", build)


def current_bookings(logs: TravelLogs) -> DataFrame:
    """Latest state of every booking (record key), whether or not its flight is known."""
    latest = latest_per_key(
        logs.bookings.where(F.col("key").isNotNull()).select("key", "value", "ts", "offset"),
        ["key"],
    )
    return latest.select(
        *[F.col(f"value.{f}").alias(f) for f in BOOKING_FIELDS], "ts", "offset"
    )


def traveller_bookings(logs: TravelLogs) -> DataFrame:
    """Each traveller's active bookings as one list, sorted by departureDate then bookingId."""
    active = current_bookings(logs).where(F.col("status").isin(*LIVE_BOOKING_STATUS))
    entry = F.struct("departureDate", "bookingId", "flightNumber", "seatNumber", "status")
    grouped = active.groupBy("userId").agg(F.sort_array(F.collect_list(entry)).alias("_b"))
    return grouped.select(
        "userId",
        F.transform(
            "_b",
            lambda b: F.struct(
                b["bookingId"].alias("bookingId"), b["flightNumber"].alias("flightNumber"),
                b["departureDate"].alias("departureDate"), b["seatNumber"].alias("seatNumber"),
                b["status"].alias("status"),
            ),
        ).alias("bookings"),
        F.size("_b").alias("n_bookings"),
    )


def bookings_by_flight(logs: TravelLogs) -> DataFrame:
    """Booking records re-keyed by flight key and numbered per flight in event order."""
    recs = _booking_records(logs)
    w = Window.partitionBy("flight_key").orderBy("eff_ts", "partition", "offset")
    return recs.select(
        "flight_key", F.row_number().over(w).cast("bigint").alias("seq_no"), "bookingId",
        "status", "eff_ts", "ts", "partition", "offset",
    )


# ---- status updates -------------------------------------------------------------------------


def status_records(log: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    timed = with_eff_ts_distinct(log)
    return timed.where(F.col("value").isNotNull()).select(
        "partition", "offset", flight_key().alias("flight_key"),
        *[F.col(f"value.{f}").alias(f) for f in fields], "ts", "eff_ts",
    )


def current_flight_status(logs: TravelLogs) -> DataFrame:
    """Latest reported status of every flight key, with the number of updates."""
    fields = ("eventId", *STATUS_FIELDS)
    recs = status_records(logs.status_updates, fields)
    grouped = recs.groupBy("flight_key").agg(
        F.max_by(F.struct(*fields), F.struct("eff_ts", "partition", "offset")).alias("_r"),
        F.count(F.lit(1)).alias("n_updates"),
    )
    return grouped.select("flight_key", *[F.col(f"_r.{f}").alias(f) for f in fields],
                          "n_updates")


# ---- the time line: as-of join, store versions, notifications ------------------------------


def _timeline(logs: TravelLogs) -> DataFrame:
    """Flights, bookings and status updates of each flight key on one ordered time line."""
    flights = passenger_records(logs).select(
        "flight_key", record_time(RANK_FLIGHT).alias("seq"),
        F.struct(
            F.col("partition").alias("flight_partition"),
            F.col("offset").alias("flight_offset"),
            "departureAirport", "arrivalAirport",
        ).alias("flight"),
    )
    bookings = _booking_records(logs).select(
        "flight_key", record_time(RANK_BOOKING).alias("seq"),
        F.struct("partition", "offset", *BOOKING_FIELDS, "ts", "eff_ts").alias("booking"),
    )
    statuses = status_records(logs.status_updates, ("eventId", *STATUS_FIELDS)).select(
        "flight_key", record_time(RANK_STATUS).alias("seq"),
        F.struct("eventId", *STATUS_FIELDS, "ts").alias("update"),
    )
    flight_t = flights.schema["flight"].dataType.simpleString()
    booking_t = bookings.schema["booking"].dataType.simpleString()
    update_t = statuses.schema["update"].dataType.simpleString()

    def shaped(df: DataFrame) -> DataFrame:
        return df.select(
            "flight_key", "seq",
            (F.col("flight") if "flight" in df.columns else F.lit(None)).cast(flight_t)
            .alias("flight"),
            (F.col("booking") if "booking" in df.columns else F.lit(None)).cast(booking_t)
            .alias("booking"),
            (F.col("update") if "update" in df.columns else F.lit(None)).cast(update_t)
            .alias("update"),
        )

    return reduce(DataFrame.unionByName, [shaped(flights), shaped(bookings), shaped(statuses)])


def _matched_bookings(logs: TravelLogs) -> DataFrame:
    """Every booking row with its as-of flight (or null) and the status in force before it."""
    return logs.memo("matched_bookings", lambda: _match_bookings(logs))


def _match_bookings(logs: TravelLogs) -> DataFrame:
    line = _timeline(logs).where(F.col("flight_key").isNotNull())
    w = Window.partitionBy("flight_key").orderBy("seq")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("flight_key")
    return line.select(
        "flight_key", "seq", "booking",
        F.last("flight", ignorenulls=True).over(upto).alias("flight"),
        F.last("update", ignorenulls=True).over(upto).alias("update"),
        F.max(F.col("flight").isNotNull()).over(whole).alias("has_flight"),
    ).where(F.col("booking").isNotNull())


ASOF_COLUMNS = (
    "partition", "offset", *BOOKING_FIELDS, "ts", "flight_partition", "flight_offset",
    "departureAirportInfo", "arrivalAirportInfo",
)


def _asof_rows(logs: TravelLogs) -> DataFrame:
    """Matched bookings, flattened, keeping seq, flight_key, eff_ts and the status in force."""
    return logs.memo("asof_rows", lambda: _flatten_matches(logs))


def _flatten_matches(logs: TravelLogs) -> DataFrame:
    m = _matched_bookings(logs).where(F.col("flight").isNotNull())
    return m.select(
        "flight_key", "seq",
        *[F.col(f"booking.{c}").alias(c) for c in ("partition", "offset", *BOOKING_FIELDS, "ts",
                                                    "eff_ts")],
        F.col("flight.flight_partition").alias("flight_partition"),
        F.col("flight.flight_offset").alias("flight_offset"),
        F.col("flight.departureAirport").alias("departureAirport"),
        F.col("flight.arrivalAirport").alias("arrivalAirport"),
        F.col("update").alias("update"),
    )


def booking_flight_asof(logs: TravelLogs) -> DataFrame:
    """Each booking record joined to the passenger flight version current when it arrived."""
    return enrich_with_airports(_asof_rows(logs), airport_lookup(logs)).select(*ASOF_COLUMNS)


def unmatched_bookings(logs: TravelLogs) -> DataFrame:
    """Booking records the as-of join drops: no passenger flight at all, or only later ones."""
    m = _matched_bookings(logs).where(F.col("flight").isNull())
    return m.select(
        F.col("booking.partition").alias("partition"), F.col("booking.offset").alias("offset"),
        F.col("booking.bookingId").alias("bookingId"), "flight_key",
        F.col("booking.status").alias("status"),
        F.when(F.col("has_flight"), F.lit("early")).otherwise(F.lit("no_flight")).alias("reason"),
    )


def localized_airports(logs: TravelLogs) -> DataFrame:
    """Each matched booking's two airports cut down to English plus the preferred language."""
    return enrich_with_airports(_asof_rows(logs), airport_lookup(logs)).select(
        "partition", "offset", "preferredLanguage",
        localized_airport(F.col("departureAirportInfo"), F.col("preferredLanguage"))
        .alias("departureAirport"),
        localized_airport(F.col("arrivalAirportInfo"), F.col("preferredLanguage"))
        .alias("arrivalAirport"),
    )


def _versions(logs: TravelLogs) -> DataFrame:
    """Booking versions per (flight_key, bookingId) in seq order, with the next version."""
    return logs.memo("versions", lambda: _booking_versions(logs))


def _booking_versions(logs: TravelLogs) -> DataFrame:
    rows = _asof_rows(logs)
    w = Window.partitionBy("flight_key", "bookingId").orderBy("seq")
    return rows.select(
        "*",
        F.col("status").isin(*LIVE_BOOKING_STATUS).alias("live"),
        F.lead("seq").over(w).alias("next_seq"),
        expires_at(F.col("departureDate")).alias("expires_at"),
    )


def booking_validity(logs: TravelLogs) -> DataFrame:
    """The booking store as intervals: which version of each booking is live, from when to when."""
    v = _versions(logs)
    return v.select(
        "flight_key", "bookingId", "partition", "offset", "status", "live",
        F.col("eff_ts").alias("valid_from"),
        F.col("next_seq.eff_ts").alias("valid_to"),
        F.col("next_seq.partition").alias("next_partition"),
        F.col("next_seq.offset").alias("next_offset"),
        "expires_at",
    )


def live_bookings_as_of(logs: TravelLogs, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Bookings live at ``as_of`` on flights not yet expired (the store after eviction)."""
    t = F.to_timestamp(F.lit(as_of))
    v = _versions(logs).where(F.col("eff_ts") <= t)
    cols = ("userId", "status", "seatNumber", "flightClass", "partition", "offset",
            "expires_at", "live")
    latest = v.groupBy("flight_key", "bookingId").agg(
        F.max_by(F.struct(*cols), "seq").alias("_r")
    )
    return latest.where(F.col("_r.live") & (F.col("_r.expires_at") > t)).select(
        "flight_key", "bookingId", *[F.col(f"_r.{c}").alias(c) for c in cols[:-1]]
    )


NOTIFICATION_COLUMNS = (
    "trigger", "trigger_partition", "trigger_offset", "bookingId", "key", "ts",
    "notificationId", "userId", "email", "phoneNumber", "deviceID", "preferredLanguage",
    "contactPreference", "flightNumber", "departureDate", "flightClass", "flightStatus",
    "newDepartureTime", "newArrivalTime", "delayMinutes", "departureAirport", "arrivalAirport",
    "seatNumber", "reservationCode", "remarks",
)


def notification_columns(trigger: str | Column, t_partition: Column, t_offset: Column,
                         t_ts: Column, status: Column) -> list[Column]:
    """The notification record of a (trigger, booking) pair, ``NOTIFICATION_COLUMNS`` in order.

    Expects the booking fields, ``departureAirportInfo`` and ``arrivalAirportInfo`` as columns;
    ``status`` is the status update in force (a struct, null when there is none).
    """
    kind = F.lit(trigger) if isinstance(trigger, str) else trigger
    identity = F.concat_ws("|", kind, t_partition.cast("string"),
                           t_offset.cast("string"), F.col("bookingId"))
    return [
        kind.alias("trigger"),
        t_partition.alias("trigger_partition"),
        t_offset.alias("trigger_offset"),
        F.col("bookingId"),
        F.col("userId").alias("key"),
        t_ts.alias("ts"),
        uuid7(t_ts, identity).alias("notificationId"),
        "userId", "email", "phoneNumber", "deviceID", "preferredLanguage", "contactPreference",
        "flightNumber", "departureDate", "flightClass",
        F.coalesce(status["status"], F.lit("ON_TIME")).alias("flightStatus"),
        status["newDepartureTime"].alias("newDepartureTime"),
        status["newArrivalTime"].alias("newArrivalTime"),
        status["delayMinutes"].alias("delayMinutes"),
        localized_airport(F.col("departureAirportInfo"), F.col("preferredLanguage"))
        .alias("departureAirport"),
        localized_airport(F.col("arrivalAirportInfo"), F.col("preferredLanguage"))
        .alias("arrivalAirport"),
        "seatNumber", "reservationCode",
        status["remarks"].alias("remarks"),
    ]


def booking_notifications(logs: TravelLogs) -> DataFrame:
    """One notification per active booking event that found its flight, before expiry."""
    rows = _asof_rows(logs).where(
        F.col("status").isin(*LIVE_BOOKING_STATUS)
        & (F.col("ts") < expires_at(F.col("departureDate")))
    )
    return enrich_with_airports(rows, airport_lookup(logs)).select(
        *notification_columns("booking", F.col("partition"), F.col("offset"), F.col("ts"),
                       F.col("update"))
    )


def _fan_out(versions: DataFrame, triggers: DataFrame, booked_before_expiry: bool = True):
    """Pair each trigger with every booking whose version in force at the trigger is live.

    An interval join on the flight key: a version holds from its seq until the next version's.
    Both sides are partitioned by flight key, and each flight's store is bounded by its seats.
    """
    live = F.col("live")
    if booked_before_expiry:
        live = live & (F.col("ts") < F.col("expires_at"))
    v = versions.where(live).alias("v")
    t = triggers.alias("t")
    cond = (
        (F.col("v.flight_key") == F.col("t.flight_key"))
        & (F.col("v.seq") < F.col("t.seq"))
        & (F.col("v.next_seq").isNull() | (F.col("v.next_seq") > F.col("t.seq")))
    )
    return v.join(t, cond, "inner")


def notification_pairs(logs: TravelLogs) -> DataFrame:
    """Every (trigger, booking) pair of the notification history.

    One shuffle puts each flight's time line in one place; over it, by seq, each booking row
    gets the flight version and the status update in force (running ``last``), and each matched
    booking version its next version (a window by flight and booking on the same partitioning).
    Live versions booked before expiry are left-joined on the flight key to the status updates
    that fall inside their validity and before expiry: the status fan-out as an interval join,
    whose work is the size of its output however many updates one flight gets. The first row
    of each version also carries its own booking notification, so both kinds come out of one
    plan and the time line is built once.
    """
    return logs.memo("notification_pairs", lambda: _pairs_from_line(logs))


def _pairs_from_line(logs: TravelLogs) -> DataFrame:
    line = _timeline(logs).where(F.col("flight_key").isNotNull())
    upto = Window.partitionBy("flight_key").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = line.select(
        "flight_key", "seq", "booking",
        F.last("flight", ignorenulls=True).over(upto).alias("flight"),
        F.last("update", ignorenulls=True).over(upto).alias("in_force"),
    ).where(F.col("booking").isNotNull() & F.col("flight").isNotNull())
    version = Window.partitionBy("flight_key", F.col("booking.bookingId")).orderBy("seq")
    expiry = expires_at(F.col("booking.departureDate"))
    live = F.col("booking.status").isin(*LIVE_BOOKING_STATUS) & (F.col("booking.ts") < expiry)
    versions = rows.withColumn("next_seq", F.lead("seq").over(version)).where(live).select(
        "flight_key", "seq", "next_seq", "booking", "in_force",
        F.col("flight.departureAirport").alias("departureAirport"),
        F.col("flight.arrivalAirport").alias("arrivalAirport"),
        expiry.alias("expires_at"),
    ).alias("v")
    updates = status_records(logs.status_updates, ("eventId", *STATUS_FIELDS)).select(
        F.col("flight_key").alias("t_flight_key"), record_time(RANK_STATUS).alias("t_seq"),
        F.struct("eventId", *STATUS_FIELDS, "ts").alias("t_update"),
    ).alias("t")
    cond = (
        (F.col("v.flight_key") == F.col("t.t_flight_key"))
        & (F.col("t.t_seq") > F.col("v.seq"))
        & (F.col("v.next_seq").isNull() | (F.col("t.t_seq") < F.col("v.next_seq")))
        & (F.col("t.t_update.ts") < F.col("v.expires_at"))
    )
    joined = versions.join(updates, cond, "left")
    per_version = Window.partitionBy(
        "flight_key", F.col("booking.partition"), F.col("booking.offset")
    ).orderBy(F.col("t_seq").asc_nulls_first())
    joined = joined.withColumn("_first", F.row_number().over(per_version) == 1)
    own = F.when(F.col("_first"), F.array(F.struct(
        F.lit("booking").alias("kind"), F.col("booking.partition").alias("partition"),
        F.col("booking.offset").alias("offset"), F.col("booking.ts").alias("ts"),
        F.col("in_force").alias("status"),
    )))
    fan_out = F.when(F.col("t_seq").isNotNull(), F.array(F.struct(
        F.lit("status").alias("kind"), F.col("t_seq.partition").alias("partition"),
        F.col("t_seq.offset").alias("offset"), F.col("t_update.ts").alias("ts"),
        F.col("t_update").alias("status"),
    )))
    empty = F.array().cast(
        "array<struct<kind:string,partition:int,offset:bigint,ts:timestamp,status:"
        + line.schema["update"].dataType.simpleString() + ">>"
    )
    pairs = joined.select(
        *[F.col(f"booking.{f}").alias(f) for f in BOOKING_FIELDS],
        "departureAirport", "arrivalAirport",
        F.explode(F.concat(F.coalesce(own, empty), F.coalesce(fan_out, empty))).alias("p"),
    )
    return enrich_with_airports(pairs, airport_lookup(logs)).select(*notification_columns(
        F.col("p.kind"), F.col("p.partition"), F.col("p.offset"), F.col("p.ts"),
        F.col("p.status"),
    ), F.col("status").alias("booking_status"),
        F.when(F.col("p.kind") == "status", F.col("p.status.eventId")).alias("event_id"))


def status_notifications(logs: TravelLogs) -> DataFrame:
    """Each status update fanned out to every booking live on its flight at that moment."""
    return flight_notifications(logs).where(F.col("trigger") == "status")


def flight_notifications(logs: TravelLogs) -> DataFrame:
    """Every traveller notification: booking notifications and status fan-outs, a bag union."""
    return notification_pairs(logs).select(*NOTIFICATION_COLUMNS)


def notification_volume(logs: TravelLogs) -> DataFrame:
    """Notifications per UTC day, trigger kind, flight status and contact channel."""
    n = flight_notifications(logs)
    return n.groupBy(
        F.to_date(F.col("ts")).alias("day"), "trigger", "flightStatus", "contactPreference"
    ).agg(F.count(F.lit(1)).alias("n"), F.countDistinct("userId").alias("n_users"))


# ---- departure updates and baggage -----------------------------------------------------------

DEPARTURE_OPTIONAL = ("baggageDropDesk", "delayMinutes", "newGate", "newDepartureTime")


def departure_status(logs: TravelLogs) -> DataFrame:
    """Latest departure status per flight key, with the last known gate, desk, delay and time.

    Gate and time are sent only on change, so each optional field is its last non-null value.
    """
    recs = distinct_records(
        logs.departures.where(F.col("value").isNotNull() & F.col("key").isNotNull())
    )
    last_non_null = [
        F.max_by(F.col(f"value.{f}"), F.when(F.col(f"value.{f}").isNotNull(), F.col("offset")))
        .alias(f)
        for f in DEPARTURE_OPTIONAL
    ]
    g = recs.groupBy(F.col("key").alias("flight_key")).agg(
        F.max_by(F.struct("value.status", "value.flightNumber", "value.departureDate"),
                 "offset").alias("_last"),
        *last_non_null,
        F.count(F.lit(1)).alias("n_updates"),
    )
    return g.select(
        "flight_key", F.col("_last.flightNumber").alias("flightNumber"),
        F.col("_last.departureDate").alias("departureDate"),
        F.col("_last.status").alias("status"), *DEPARTURE_OPTIONAL, "n_updates",
    )


def departure_pairs(logs: TravelLogs, updates: DataFrame) -> DataFrame:
    """Departure records paired with the bookings live on their flight, as ``t`` and ``v``.

    ``updates`` has ``flight_key``, ``partition``, ``offset``, ``ts`` and ``eff_ts``; its other
    columns come along in the struct ``t_update``. Records after their flight's expiry pair with none.
    """
    rest = [c for c in updates.columns if c not in ("flight_key", "partition", "offset", "eff_ts")]
    ups = updates.where(
        F.col("ts") < expires_at(F.split(F.col("flight_key"), "_").getItem(0))
    ).select(
        "flight_key", record_time(RANK_STATUS).alias("seq"), F.col("partition").alias("t_partition"),
        F.col("offset").alias("t_offset"), F.struct(*rest).alias("t_update"),
    )
    return _fan_out(_versions(logs), ups, booked_before_expiry=False)


def departure_notifications(logs: TravelLogs) -> DataFrame:
    """Each departure update fanned out to the bookings live on that flight."""
    updates = status_records(logs.departures, ("status", "delayMinutes", "newGate"))
    return departure_pairs(logs, updates).select(
        F.col("t_partition").alias("partition"), F.col("t_offset").alias("offset"),
        "bookingId", F.col("v.flight_key").alias("flight_key"), "userId", "contactPreference",
        F.col("t_update.status").alias("status"),
        F.col("t_update.delayMinutes").alias("delayMinutes"),
        F.col("t_update.newGate").alias("newGate"),
    )


def flight_manifest(logs: TravelLogs, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per current passenger flight with live bookings: class counts and departure status.

    One pass over the time line: the as-of window gives each booking row its flight, one
    aggregate per (flight, booking) keeps the booking's latest version at ``as_of`` (and, in
    the group of flight rows, the latest flight version), and one aggregate per flight counts
    the live bookings. Both aggregates run on the line's partitioning by flight key.
    """
    t = F.to_timestamp(F.lit(as_of))
    line = _timeline(logs).where(F.col("flight_key").isNotNull())
    upto = Window.partitionBy("flight_key").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = line.select(
        "flight_key", "seq", "flight", "booking",
        F.last("flight", ignorenulls=True).over(upto).alias("asof_flight"),
    )
    is_version = (
        F.col("booking").isNotNull() & F.col("asof_flight").isNotNull()
        & (F.col("seq.eff_ts") <= t)
    )
    version = F.struct(
        F.col("booking.status").alias("status"),
        F.col("booking.flightClass").alias("flightClass"),
        expires_at(F.col("booking.departureDate")).alias("expires_at"),
    )
    per_booking = rows.groupBy("flight_key", F.col("booking.bookingId").alias("bookingId")).agg(
        F.max_by(F.when(is_version, version), F.when(is_version, F.col("seq"))).alias("v"),
        F.max_by(F.col("flight"), F.when(F.col("flight").isNotNull(), F.col("seq")))
        .alias("current"),
    )
    live = (
        F.col("v.status").isin(*LIVE_BOOKING_STATUS) & (F.col("v.expires_at") > t)
    )
    per_flight = per_booking.groupBy("flight_key").agg(
        F.max_by(F.col("current"), F.col("current").isNotNull()).alias("current"),
        F.count(F.when(live, 1)).alias("n_live"),
        F.count(F.when(live & (F.col("v.flightClass") == "ECONOMY"), 1)).alias("n_economy"),
        F.count(F.when(live & (F.col("v.flightClass") == "BUSINESS"), 1)).alias("n_business"),
        F.count(F.when(live & (F.col("v.flightClass") == "FIRST"), 1)).alias("n_first"),
        F.count(F.when(live & (F.col("v.status") == "CHECKED_IN"), 1)).alias("n_checked_in"),
    ).where(F.col("current").isNotNull() & (F.col("n_live") > 0))
    flights = per_flight.select(
        "flight_key", F.col("current.departureAirport").alias("departureAirport"),
        F.col("current.arrivalAirport").alias("arrivalAirport"),
        "n_live", "n_economy", "n_business", "n_first", "n_checked_in",
    )
    dep = departure_status(logs).select(
        "flight_key", F.col("status").alias("departure_status"), F.col("newGate").alias("gate")
    )
    return flights.join(dep, "flight_key", "left")


def baggage_status(logs: TravelLogs) -> DataFrame:
    """Latest scan of every bag by (scan time, trackingId); a late earlier scan never wins."""
    recs = logs.baggage.where(F.col("value").isNotNull()).select(
        F.col("value.baggageId").alias("baggageId"), "value",
        utc_instant(F.col("value.scanTime")).alias("scan_ts"),
    )
    g = recs.groupBy("baggageId").agg(
        F.max_by(F.struct("value", "scan_ts"), F.struct("scan_ts", "value.trackingId"))
        .alias("_r")
    )
    return g.select(
        "baggageId", F.col("_r.value.trackingId").alias("trackingId"),
        F.col("_r.value.flightNumber").alias("flightNumber"),
        F.col("_r.value.departureDate").alias("departureDate"),
        F.col("_r.scan_ts").alias("scan_ts"),
        F.col("_r.value.airportCode").alias("airportCode"),
        F.col("_r.value.location").alias("location"),
        F.col("_r.value.status").alias("status"),
    )


# A bag's way in order; the three in the middle belong to a connection.
BAG_STEPS = ("DROPPED_OFF", "LOADED_ON_FLIGHT", "UNLOADED_FROM_FLIGHT", "IN_TRANSIT_TO_CONNECTION",
             "LOADED_ON_CONNECTION_FLIGHT", "UNLOADED_FROM_CONNECTION_FLIGHT", "ON_BAGGAGE_BELT",
             "HOLD_NOT_COLLECTED")
BAG_CONNECTION = BAG_STEPS[3:6]


def baggage_journeys(logs: TravelLogs) -> DataFrame:
    """Every bag's scans in the order of their times, its duration and the steps without a scan.

    Of records with the same baggageId and trackingId the last one counts. A step is missing if
    the bag has none of it but a later one; a connection's steps only if the bag has another of
    them. A bag may go from the flight to the hold without the belt.
    """
    scan = F.struct(
        utc_instant(F.col("value.scanTime")).alias("scan_ts"), "value.trackingId",
        "value.airportCode", "value.location", "value.status", "value.flightNumber",
        "value.departureDate",
    )
    scans = (
        logs.baggage.where(F.col("value").isNotNull())
        .groupBy(F.col("value.baggageId").alias("baggageId"), F.col("value.trackingId").alias("_id"))
        .agg(F.max_by(scan, F.struct("partition", "offset")).alias("scan"))
    )
    bags = scans.groupBy("baggageId").agg(
        F.sort_array(F.collect_list("scan")).alias("scans"),
        F.min("scan.scan_ts").alias("first"), F.max("scan.scan_ts").alias("last"),
    )
    steps = F.array(*[F.lit(s) for s in BAG_STEPS])
    had = F.col("scans.status")
    latest = F.array_max(F.transform(had, lambda s: F.array_position(steps, s)))
    connects = F.arrays_overlap(had, F.array(*[F.lit(s) for s in BAG_CONNECTION]))
    missing = F.filter(steps, lambda s: (
        ~F.array_contains(had, s) & (F.array_position(steps, s) < latest)
        & (s != "ON_BAGGAGE_BELT") & (~s.isin(*BAG_CONNECTION) | connects)
    ))
    end = F.element_at("scans", -1)
    return bags.select(
        "baggageId", end["flightNumber"].alias("flightNumber"),
        end["departureDate"].alias("departureDate"),
        F.transform("scans", lambda s: s.dropFields("flightNumber", "departureDate"))
        .alias("journey"),
        F.floor((F.unix_micros("last") - F.unix_micros("first")) / 1_000_000).alias("duration_s"),
        missing.alias("missing_scans"),
    )


def baggage_by_flight(logs: TravelLogs) -> DataFrame:
    """Bags per flight by their latest status."""
    return baggage_status(logs).groupBy("flightNumber", "departureDate", "status").agg(
        F.count(F.lit(1)).alias("n_bags"), F.max("scan_ts").alias("last_scan_ts")
    )


def bags_on_cancelled_flights(logs: TravelLogs) -> DataFrame:
    """Bags whose flight's latest departure status is CANCELLED, with where each was last seen."""
    bags = baggage_status(logs).withColumn("flight_key", flight_key(""))
    cancelled = departure_status(logs).where(F.col("status") == "CANCELLED").select("flight_key")
    return bags.join(cancelled, "flight_key", "left_semi").select(
        "baggageId", "flightNumber", "departureDate", "scan_ts", "airportCode", "location",
        "status",
    )


# ---- analytics ------------------------------------------------------------------------------


def distinct_travellers_per_airport_approx(logs: TravelLogs, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct travellers per departure airport over active matched bookings.

    HyperLogLog++ sketches merge map-side, so the hub airport is not gathered into one task.
    """
    rows = _asof_rows(logs).where(F.col("status").isin(*LIVE_BOOKING_STATUS))
    return rows.groupBy(F.col("departureAirport").alias("airportCode")).agg(
        F.approx_count_distinct("userId", rsd).alias("n_travellers")
    )


def delay_percentiles_approx(logs: TravelLogs, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of reported delays per airline and airport."""
    delays = status_records(logs.status_updates, STATUS_FIELDS).where(
        (F.col("status") == "DELAYED") & F.col("delayMinutes").isNotNull()
    ).select("flight_key", "delayMinutes")
    flights = latest_flights(logs).select("flight_key", "airline", "departureAirport")
    q = F.percentile_approx("delayMinutes", [0.5, 0.95], accuracy)
    return (
        delays.join(flights, "flight_key", "inner")
        .groupBy("airline", "departureAirport")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("airline", "departureAirport", "n", F.col("_q")[0].alias("p50"),
                F.col("_q")[1].alias("p95"))
    )


def travel_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records of the six travel feeds, each with its reasons."""
    feeds = Feeds(spark, base_dir)
    return quarantine({f: feeds.log(f) for f in TRAVEL_FEEDS})


def feed_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: rows, records, replays, tombstones, resends, late records and rejects.

    All feeds are checked in one plan over their envelopes, with values cut down to a digest. The
    effective time finds late records (their own ts is below it). An aggregate by key, value and ts
    then finds resends, and one by feed adds up. Each step splits or pre-aggregates busy keys.
    """
    from changeflow.operators.quarantine import is_valid
    from changeflow.schemas import PRODUCT_FEEDS

    feeds = Feeds(spark, base_dir)
    log = reduce(DataFrame.unionByName, [
        feeds.log(feed).select(
            F.lit(feed).alias("feed"), "key", "partition", "offset", "ts",
            F.col("value").isNull().alias("tombstone"),
            F.md5(F.to_json(F.struct("value"))).alias("digest"),
            is_valid(feed).alias("valid"),
        )
        for feed in (*PRODUCT_FEEDS, *TRAVEL_FEEDS)
    ])
    record = ~F.col("copy")
    late = record & (F.col("ts") < F.col("eff_ts"))
    lateness = F.floor((F.unix_micros("eff_ts") - F.unix_micros("ts")) / 1_000_000)
    sent = with_eff_ts_split(log, ("feed", "key")).groupBy("feed", "key", "digest", "ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(record, 1)).alias("records"),
        F.count(F.when(record & F.col("tombstone"), 1)).alias("tombstones"),
        F.count(F.when(late, 1)).alias("late"),
        F.max(F.when(late, lateness)).alias("lateness"),
        F.count(F.when(record & ~F.col("valid"), 1)).alias("rejected"),
    )
    return sent.groupBy("feed").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("records").alias("n_records"),
        F.sum(F.col("rows") - F.col("records")).alias("n_replayed"),
        F.sum("tombstones").alias("n_tombstones"),
        F.sum(F.greatest(F.col("records") - 1, F.lit(0))).alias("n_resends"),
        F.sum("late").alias("n_late"),
        F.coalesce(F.max("lateness"), F.lit(0)).cast("bigint").alias("max_lateness_s"),
        F.sum("rejected").alias("n_rejected"),
    )
