"""Travel job: hand-built edge cases, time parsing, ids, and a brute-force fan-out check."""

from __future__ import annotations

import collections
import datetime as dt
import re

from pyspark.sql import functions as F

from changeflow.functions.times import flight_instants
from changeflow.jobs import travel as jobs
from changeflow.plans import travel as T
from tests.logs import log

DATE = "2024-03-10"
FKEY = f"{DATE}_XY100"


def _airport(code, langs=("en",)):
    return {"airportCode": code, "nameEnglish": f"{code} Airport", "cityEnglish": "City",
            "countryEnglish": "Country",
            "translations": [{"languageCode": lang, "name": f"{code}-{lang}", "city": "c",
                              "country": "k"} for lang in langs]}


def _flight(category="PASSENGER", dep="AAA", arr="BBB", number="XY100", date=DATE):
    return {"flightNumber": number, "departureDate": date, "airline": "Air", "departureAirport": dep,
            "arrivalAirport": arr, "departureTime": "22:00:00", "arrivalTime": "01:00:00",
            "flightCategory": category}


def _booking(bid, status="BOOKED", user="U1", lang="fr", date=DATE):
    # A made-up traveller for the test.
    return {"bookingId": bid, "userId": user, "flightNumber": "XY100", "departureDate": date,
            "seatNumber": "1A", "reservationCode": "R1", "flightClass": "ECONOMY",
            "status": status, "email": "u@example.test", "phoneNumber": None, "deviceID": None,
            "preferredLanguage": lang, "contactPreference": "EMAIL"}


def _status(eid, status="DELAYED", delay=30, date=DATE):
    return {"eventId": eid, "flightNumber": "XY100", "departureDate": date, "status": status,
            "newDepartureTime": None, "newArrivalTime": None, "delayMinutes": delay,
            "remarks": None}


def _logs(spark, flights=(), bookings=(), statuses=(), airports=None):
    airports = airports if airports is not None else [
        ("AAA", _airport("AAA", ("en", "fr", "de")), "2023-12-01 00:00", 0, 1),
        ("BBB", _airport("BBB", ("de",)), "2023-12-01 00:00", 0, 2),
    ]
    return T.TravelLogs.from_logs({
        "airports": log(spark, "airports", airports),
        "flights": log(spark, "flights", list(flights)),
        "bookings": log(spark, "bookings", list(bookings)),
        "flight_status_updates": log(spark, "flight_status_updates", list(statuses)),
        "departure_updates": log(spark, "departure_updates", []),
        "baggage_scans": log(spark, "baggage_scans", []),
    })


def _kinds(logs):
    return sorted((r.trigger, r.bookingId, r.flightStatus)
                  for r in T.flight_notifications(logs).collect())


def test_booking_before_its_flight_is_never_notified(spark):
    logs = _logs(spark, bookings=[("B1", _booking("B1"), "2024-03-01 00:00", 0, 1)],
                 flights=[(FKEY, _flight(), "2024-03-02 00:00", 0, 1)],
                 statuses=[(FKEY, _status("E1"), "2024-03-03 00:00", 0, 1)])
    assert _kinds(logs) == []
    assert [r.reason for r in T.unmatched_bookings(logs).collect()] == ["early"]


def test_booking_keeps_the_flight_version_it_met(spark):
    logs = _logs(spark, flights=[(FKEY, _flight(arr="BBB"), "2024-03-01 00:00", 0, 1),
                                 (FKEY, _flight(arr="CCC"), "2024-03-03 00:00", 0, 2)],
                 bookings=[("B1", _booking("B1"), "2024-03-02 00:00", 0, 1)])
    rows = T.booking_flight_asof(logs).collect()
    assert [(r.flight_offset, r.arrivalAirportInfo.airportCode) for r in rows] == [(1, "BBB")]


def test_equal_times_match_and_passenger_version_is_kept(spark):
    logs = _logs(spark, flights=[(FKEY, _flight(), "2024-03-01 00:00", 0, 1),
                                 (FKEY, _flight(category="FREIGHT"), "2024-03-01 00:00", 0, 2)],
                 bookings=[("B1", _booking("B1"), "2024-03-01 00:00", 0, 1)])
    assert [r.flight_offset for r in T.booking_flight_asof(logs).collect()] == [1]


def test_two_bookings_and_a_delay(spark):
    logs = _logs(spark, flights=[(FKEY, _flight(), "2024-03-01 00:00", 0, 1)],
                 bookings=[("B1", _booking("B1"), "2024-03-02 00:00", 0, 1),
                           ("B2", _booking("B2"), "2024-03-02 01:00", 1, 1)],
                 statuses=[(FKEY, _status("E1"), "2024-03-03 00:00", 0, 1)])
    assert _kinds(logs) == [("booking", "B1", "ON_TIME"), ("booking", "B2", "ON_TIME"),
                            ("status", "B1", "DELAYED"), ("status", "B2", "DELAYED")]


def test_check_in_updates_and_cancellation_removes(spark):
    logs = _logs(spark, flights=[(FKEY, _flight(), "2024-03-01 00:00", 0, 1)],
                 bookings=[("B1", _booking("B1"), "2024-03-02 00:00", 0, 1),
                           ("B1", _booking("B1", "CHECKED_IN"), "2024-03-02 01:00", 0, 2),
                           ("B2", _booking("B2"), "2024-03-02 00:00", 1, 1),
                           ("B2", _booking("B2", "CANCELLED_BY_USER"), "2024-03-02 02:00", 1, 2)],
                 statuses=[(FKEY, _status("E1"), "2024-03-03 00:00", 0, 1)])
    assert _kinds(logs) == [("booking", "B1", "ON_TIME"), ("booking", "B1", "ON_TIME"),
                            ("booking", "B2", "ON_TIME"), ("status", "B1", "DELAYED")]


def test_status_before_booking_is_in_force(spark):
    logs = _logs(spark, flights=[(FKEY, _flight(), "2024-03-01 00:00", 0, 1)],
                 statuses=[(FKEY, _status("E1"), "2024-03-02 00:00", 0, 1)],
                 bookings=[("B1", _booking("B1"), "2024-03-03 00:00", 0, 1)])
    assert _kinds(logs) == [("booking", "B1", "DELAYED")]


def test_other_date_and_expiry_notify_nobody(spark):
    other = "2024-03-11_XY100"
    logs = _logs(spark, flights=[(FKEY, _flight(), "2024-03-01 00:00", 0, 1)],
                 bookings=[("B1", _booking("B1"), "2024-03-02 00:00", 0, 1)],
                 statuses=[(other, _status("E1", date="2024-03-11"), "2024-03-03 00:00", 0, 1),
                           (FKEY, _status("E2"), "2024-03-12 00:00", 0, 2)])
    assert _kinds(logs) == [("booking", "B1", "ON_TIME")]


def test_unknown_airport_and_language(spark):
    logs = _logs(spark, flights=[(FKEY, _flight(arr="ZZZ"), "2024-03-01 00:00", 0, 1)],
                 bookings=[("B1", _booking("B1", lang=" FR "), "2024-03-02 00:00", 0, 1),
                           ("B2", _booking("B2", lang="xx"), "2024-03-02 00:00", 1, 1)])
    rows = {r.bookingId: r for r in T.booking_notifications(logs).collect()}
    assert rows["B1"].arrivalAirport is None
    assert [t.languageCode for t in rows["B1"].departureAirport.translations] == ["en", "fr"]
    assert [t.languageCode for t in rows["B2"].departureAirport.translations] == ["en"]


def test_time_only_arrival_moves_to_next_day(spark):
    df = spark.createDataFrame(
        [("2024-03-10", "22:00:00", "01:00:00"), ("2024-03-10", "2024-03-10T22:00:00Z",
                                                  "2024-03-11T01:00:00"),
         ("", "22:00:00", "01:00:00"), ("2024-02-30", "x", "y")],
        "d string, dep string, arr string",
    )
    d, dep, arr = flight_instants(F.col("d"), F.col("dep"), F.col("arr"))
    got = [(str(r.a), str(r.b), str(r.c)) for r in df.select(
        d.alias("a"), dep.alias("b"), arr.alias("c")).collect()]
    assert got[0] == ("2024-03-10", "2024-03-10 22:00:00", "2024-03-11 01:00:00")
    assert got[1] == ("2024-03-10", "2024-03-10 22:00:00", "2024-03-11 01:00:00")
    assert got[2] == ("None", "None", "None")
    assert got[3] == ("None", "None", "None")


def test_notification_ids_are_uuid7_unique_and_stable(spark, sf001):
    a = jobs.flight_notifications(spark, sf001).select(
        "trigger", "trigger_partition", "trigger_offset", "bookingId", "notificationId", "ts"
    ).collect()
    b = {(r.trigger, r.trigger_partition, r.trigger_offset, r.bookingId): r.notificationId
         for r in jobs.flight_notifications(spark, sf001).collect()}
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-7[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert len({r.notificationId for r in a}) == len(a) > 0
    for r in a:
        assert pattern.match(r.notificationId)
        millis = int(r.notificationId.replace("-", "")[:12], 16)
        expected = r.ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000
        assert abs(millis - expected) < 1
        assert b[(r.trigger, r.trigger_partition, r.trigger_offset, r.bookingId)] == r.notificationId


def test_status_fan_out_matches_brute_force(spark, sf001):
    """Every live matched booking at each update, recomputed in Python from the as-of rows."""
    logs = T.TravelLogs.read(spark, sf001)
    versions = collections.defaultdict(list)
    for r in T._asof_rows(logs).select("flight_key", "bookingId", "seq", "status", "ts",
                                        "departureDate").collect():
        versions[r.flight_key].append(r)
    updates = T.status_records(logs.status_updates, T.STATUS_FIELDS).select(
        "flight_key", "partition", "offset", "ts", "eff_ts").collect()
    def expiry(date):
        try:
            d = dt.datetime.strptime(date, "%Y-%m-%d")
        except (TypeError, ValueError):
            return None
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", date):
            return None
        return d + dt.timedelta(days=2)

    expected = set()
    for u in updates:
        useq = (u.eff_ts, 2, u.partition, u.offset)
        exp = expiry(u.flight_key.split("_")[0])
        if exp is None or u.ts.replace(tzinfo=None) >= exp:
            continue
        latest = {}
        for v in versions.get(u.flight_key, []):
            vseq = (v.seq.eff_ts, v.seq.rank, v.seq.partition, v.seq.offset)
            if vseq < useq and (v.bookingId not in latest or vseq > latest[v.bookingId][0]):
                latest[v.bookingId] = (vseq, v)
        for bid, (_, v) in latest.items():
            if v.status in ("BOOKED", "CHECKED_IN") and v.ts.replace(tzinfo=None) < exp:
                expected.add((u.partition, u.offset, bid))
    got = {(r.trigger_partition, r.trigger_offset, r.bookingId)
           for r in T.status_notifications(logs).collect()}
    assert got == expected and len(got) > 0


def test_feed_health_counts_replays(spark, sf001):
    rows = {r.feed: r for r in jobs.feed_health(spark, sf001).collect()}
    assert len(rows) == 11
    for r in rows.values():
        assert r.n_rows == r.n_records + r.n_replayed and r.n_replayed >= 0


def test_route_hops_match_breadth_first_search(spark, sf001):
    from changeflow.plans.network import airport_hops, route_edges

    logs = T.TravelLogs.read(spark, sf001)
    adj = collections.defaultdict(set)
    for r in route_edges(logs).collect():
        adj[r.src].add(r.dst)
    expected = {}
    for origin in list(adj):
        seen, frontier, legs = {origin}, {origin}, 0
        while frontier:
            legs += 1
            frontier = {d for s in frontier for d in adj.get(s, ())} - seen
            seen |= frontier
            for d in frontier:
                expected[(origin, d)] = legs
    got = {(r.origin, r.destination): r.legs for r in airport_hops(spark, logs).collect()}
    assert got == expected and len(got) > 0
