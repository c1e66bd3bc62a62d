"""Travel jobs: each reads the travel feeds under ``base_dir`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.plans import rebooking, stored_feeds, travellers
from changeflow.plans import travel as plan
from changeflow.plans.travel import TravelLogs
from changeflow.session import new_work_dir


def current_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest airport record per airportCode, deletes applied."""
    return plan.current_airports(TravelLogs.read(spark, base_dir))


def passenger_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passenger flight records with the flight key from the value."""
    return plan.passenger_flights(TravelLogs.read(spark, base_dir))


def flights_with_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passenger flight records enriched with both airport records."""
    return plan.flights_with_airports(TravelLogs.read(spark, base_dir))


def current_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest passenger version of every flight, with airports."""
    return plan.current_flights(TravelLogs.read(spark, base_dir))


def flight_times_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed departure date and instants of every flight record."""
    return plan.flight_times_normalized(TravelLogs.read(spark, base_dir))


def current_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest state of every booking."""
    return plan.current_bookings(TravelLogs.read(spark, base_dir))


def traveller_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each traveller's active bookings as one list."""
    return plan.traveller_bookings(TravelLogs.read(spark, base_dir))


def bookings_by_flight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booking records re-keyed by flight and numbered in event order."""
    return plan.bookings_by_flight(TravelLogs.read(spark, base_dir))


def current_flight_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest reported status of every flight."""
    return plan.current_flight_status(TravelLogs.read(spark, base_dir))


def booking_flight_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each booking joined to the flight version current when it arrived."""
    return plan.booking_flight_asof(TravelLogs.read(spark, base_dir))


def travel_feeds_by_flight(spark: SparkSession, base_dir: str, parts: int = stored_feeds.PARTS) -> DataFrame:
    """Flights, bookings and status updates stored by flight key; returns where each record lies."""
    path = new_work_dir(spark, "feeds_by_flight")
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    stored_feeds.store_by_flight(TravelLogs.read(spark, base_dir), name, path, parts)
    return stored_feeds.stored_places(spark, name, parts)


def unmatched_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booking records the as-of join drops, with the reason."""
    return plan.unmatched_bookings(TravelLogs.read(spark, base_dir))


def localized_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each matched booking's airports in English plus the preferred language."""
    return plan.localized_airports(TravelLogs.read(spark, base_dir))


def booking_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The booking store as validity intervals."""
    return plan.booking_validity(TravelLogs.read(spark, base_dir))


def live_bookings_as_of(
    spark: SparkSession, base_dir: str, as_of: str = plan.DEFAULT_AS_OF
) -> DataFrame:
    """Bookings live at an instant on flights not yet expired."""
    return plan.live_bookings_as_of(TravelLogs.read(spark, base_dir), as_of)


def booking_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """One notification per active booking event."""
    return plan.booking_notifications(TravelLogs.read(spark, base_dir))


def status_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each status update fanned out to the live bookings of its flight."""
    return plan.status_notifications(TravelLogs.read(spark, base_dir))


def flight_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every traveller notification for the whole history."""
    return plan.flight_notifications(TravelLogs.read(spark, base_dir))


def notification_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notifications per day, trigger, flight status and channel."""
    return plan.notification_volume(TravelLogs.read(spark, base_dir))


def departure_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest departure status per flight with last known gate and desk."""
    return plan.departure_status(TravelLogs.read(spark, base_dir))


def departure_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each departure update fanned out to the live bookings."""
    return plan.departure_notifications(TravelLogs.read(spark, base_dir))


def traveller_notification_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each traveller's notifications in time order with their triggers."""
    return travellers.traveller_notification_history(TravelLogs.read(spark, base_dir))


def gate_change_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """A notice per live booking when its flight's gate or departure time changes."""
    return travellers.gate_change_notifications(TravelLogs.read(spark, base_dir))


def traveller_connections(spark: SparkSession, base_dir: str, hours: int = 24) -> DataFrame:
    """Each traveller's connecting flights within ``hours``, and the connections that are missed."""
    return travellers.traveller_connections(TravelLogs.read(spark, base_dir), hours)


def rebooking_options(spark: SparkSession, base_dir: str, minutes: int = 60) -> DataFrame:
    """The earliest other way for each traveller on a cancelled flight, with at least ``minutes`` to change."""
    return rebooking.rebooking_options(spark, TravelLogs.read(spark, base_dir), minutes)


def flight_manifest(
    spark: SparkSession, base_dir: str, as_of: str = plan.DEFAULT_AS_OF
) -> DataFrame:
    """Live bookings per current flight with class counts and departure status."""
    return plan.flight_manifest(TravelLogs.read(spark, base_dir), as_of)


def baggage_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest scan of every bag."""
    return plan.baggage_status(TravelLogs.read(spark, base_dir))


def baggage_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bag's whole journey, its duration and the scans that are missing."""
    return plan.baggage_journeys(TravelLogs.read(spark, base_dir))


def baggage_by_flight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bags per flight by latest status."""
    return plan.baggage_by_flight(TravelLogs.read(spark, base_dir))


def bags_on_cancelled_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bags on flights whose latest departure status is CANCELLED."""
    return plan.bags_on_cancelled_flights(TravelLogs.read(spark, base_dir))


def distinct_travellers_per_airport_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct travellers per departure airport."""
    return plan.distinct_travellers_per_airport_approx(TravelLogs.read(spark, base_dir))


def delay_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate delay median and 95th percentile per airline and airport."""
    return plan.delay_percentiles_approx(TravelLogs.read(spark, base_dir))


def travel_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records of the six travel feeds with their reasons."""
    return plan.travel_feed_quarantine(spark, base_dir)


def feed_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: rows, records, replays, tombstones, resends, late records and rejects."""
    return plan.feed_health(spark, base_dir)


def airport_hops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fewest flight legs between every pair of connected airports."""
    from changeflow.plans.network import airport_hops as hops

    return hops(spark, TravelLogs.read(spark, base_dir))


def delay_minutes_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out delay predictions of a model trained on earlier departures."""
    from changeflow.plans.models import delay_minutes_model as model

    return model(TravelLogs.read(spark, base_dir))
