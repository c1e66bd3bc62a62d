"""The reports on one flight, its travellers and its bags. All records are made up for the tests."""

from __future__ import annotations

import pytest

from changeflow.plans import travel as T
from tests.logs import log
from tests.test_feeds import scan
from tests.test_travel import DATE, FKEY, _airport, _booking, _flight, _status


def _departure(status, gate=None, delay=None):
    return {"flightNumber": "XY100", "departureDate": DATE, "status": status, "baggageDropDesk": None,
            "delayMinutes": delay, "newGate": gate, "newDepartureTime": None}


@pytest.fixture(scope="module")
def logs(spark):
    """B1 stays booked, B2 checks in, B3 is cancelled; the flight is delayed, then cancelled."""
    at = "2024-03-%02d %02d:00"
    bookings = [
        _booking("B1"), _booking("B2", user="U2"), _booking("B3"), _booking("B2", "CHECKED_IN", user="U2"),
        _booking("B3", "CANCELLED_BY_USER"),
    ]
    bags = [
        scan("b1", "t1", f"{DATE}T08:00:00Z", "DROPPED_OFF", "XY100"), scan("b1", "t2", f"{DATE}T09:00:00Z", "LOADED_ON_FLIGHT", "XY100"),
        scan("b2", "u1", f"{DATE}T08:30:00Z", "DROPPED_OFF", "XY100"), scan("b3", "v1", f"{DATE}T08:00:00Z", "DROPPED_OFF", "XY999"),
    ]
    booked = [(b["bookingId"], b, at % (2 + i, 0), 0, i + 1) for i, b in enumerate(bookings)]
    return T.TravelLogs.from_logs({
        "airports": log(spark, "airports", [(a, _airport(a), at % (1, 0), 0, i) for i, a in enumerate(("AAA", "BBB"))]),
        "flights": log(spark, "flights", [(FKEY, _flight(), at % (1, 0), 0, 1),
                                          (FKEY, _flight("FREIGHT", arr="CCC"), at % (1, 1), 0, 2)]),
        "bookings": log(spark, "bookings", booked + booked[:1]),  # the last row is an export replay
        "flight_status_updates": log(spark, "flight_status_updates", [
            (FKEY, _status("E1"), at % (4, 12), 0, 1), (FKEY, _status("E2", delay=50), at % (4, 13), 0, 2)]),
        "departure_updates": log(spark, "departure_updates", [
            (FKEY, _departure("DELAYED", "G1", 20), at % (5, 12), 0, 1), (FKEY, _departure("CANCELLED"), at % (7, 0), 0, 2)]),
        "baggage_scans": log(spark, "baggage_scans", [
            (b["baggageId"], b, at % (10, 12), 0, i) for i, b in enumerate(bags)]),
    })


def test_bookings_are_numbered_per_flight_and_listed_per_traveller(logs):
    got = sorted((r.seq_no, r.bookingId) for r in T.bookings_by_flight(logs).collect())
    assert got == [(1, "B1"), (2, "B2"), (3, "B3"), (4, "B2"), (5, "B3")]
    lists = {r.userId: [(b.bookingId, b.status) for b in r.bookings] for r in T.traveller_bookings(logs).collect()}
    assert lists == {"U1": [("B1", "BOOKED")], "U2": [("B2", "CHECKED_IN")]}


def test_a_booking_version_is_valid_until_the_next(logs):
    rows = T.booking_validity(logs).selectExpr("bookingId", "offset", "live", "CAST(valid_to AS STRING) AS until").collect()
    assert {tuple(r) for r in rows} == {
        ("B1", 1, True, None), ("B2", 2, True, "2024-03-05 00:00:00"), ("B2", 4, True, None),
        ("B3", 3, True, "2024-03-06 00:00:00"), ("B3", 5, False, None)}


def test_notifications_are_counted_per_day_trigger_and_status(logs):
    got = {(r.day.day, r.trigger, r.flightStatus): (r.n, r.n_users) for r in T.notification_volume(logs).collect()}
    assert got == {(2, "booking", "ON_TIME"): (1, 1), (3, "booking", "ON_TIME"): (1, 1), (4, "booking", "ON_TIME"): (1, 1),
                   (4, "status", "DELAYED"): (6, 2), (5, "booking", "DELAYED"): (1, 1)}


def test_departure_updates_reach_the_bookings_live_at_that_moment(logs):
    got = {(r.offset, r.bookingId, r.status, r.delayMinutes) for r in T.departure_notifications(logs).collect()}
    assert got == {*((1, b, "DELAYED", 20) for b in ("B1", "B2", "B3")), *((2, b, "CANCELLED", None) for b in ("B1", "B2"))}


def test_manifest_counts_live_bookings_at_an_instant(logs):
    def manifest(as_of):
        return [(r.n_live, r.n_economy, r.n_checked_in, r.departure_status, r.gate) for r in T.flight_manifest(logs, as_of).collect()]

    assert manifest("2024-03-04T06:00:00Z") == [(3, 3, 0, "CANCELLED", "G1")]
    assert manifest("2024-03-09T00:00:00Z") == [(2, 2, 1, "CANCELLED", "G1")]
    assert manifest("2024-04-01T00:00:00Z") == []  # expired


def test_bags_by_flight_and_on_cancelled_flights(logs):
    got = {(r.flightNumber, r.status): r.n_bags for r in T.baggage_by_flight(logs).collect()}
    assert got == {("XY100", "LOADED_ON_FLIGHT"): 1, ("XY100", "DROPPED_OFF"): 1, ("XY999", "DROPPED_OFF"): 1}
    assert {r.baggageId for r in T.bags_on_cancelled_flights(logs).collect()} == {"b1", "b2"}


def test_flights_travellers_and_delays(logs):
    assert [(r.flightNumber, r.arrivalAirport) for r in T.current_flights(logs).collect()] == [("XY100", "BBB")]
    assert {tuple(r) for r in T.distinct_travellers_per_airport_approx(logs).collect()} == {("AAA", 2)}
    assert [tuple(r) for r in T.delay_percentiles_approx(logs).collect()] == [("Air", "AAA", 2, 30, 50)]
