"""Ways around cancelled flights against a search over all flights in order of departure."""

import datetime as dt
import random

from changeflow.plans import rebooking
from tests.test_desks import booking, flight, made_up_logs, DAY

START = dt.datetime(2024, 3, 1)


def fewest_at_earliest(flights, start, target, ready, minutes):
    """(earliest arrival, fewest flights of a way arriving then), or None."""
    best = {}
    wait = dt.timedelta(minutes=minutes)
    ordered = sorted(flights, key=lambda f: (f[3], f[4]))
    for _ in ordered:  # until nothing changes
        before = dict(best)
        for _, src, dst, departs, arrives in ordered:
            ways = [0] if src == start and departs >= ready else []
            ways += [n for (airport, n), at in best.items() if airport == src and departs >= at + wait]
            for n in ways:
                if arrives < best.get((dst, n + 1), dt.datetime.max) and n < 12:
                    best[dst, n + 1] = arrives
        if best == before:
            break
    return min(((at, n) for (airport, n), at in best.items() if airport == target), default=None)


def test_ways_equal_a_search_over_all_flights(spark, monkeypatch):
    monkeypatch.setattr(rebooking, "SLOT", 30_000)
    rng = random.Random(4)
    flights = []
    for i in range(70):
        src, dst = rng.sample("ABCDEFG", 2)
        departs = START + dt.timedelta(minutes=30 * rng.randrange(200))
        flights.append((f"f{i}", src, dst, departs, departs + dt.timedelta(minutes=30 * rng.randrange(12))))
    trips = [(f"t{i}", *rng.choices("ABCDEFGH", k=2), START + dt.timedelta(minutes=30 * rng.randrange(150))) for i in range(40)]
    got = rebooking.earliest_ways(
        spark, spark.createDataFrame(trips, "trip string, airport string, target string, ready timestamp"),
        spark.createDataFrame(flights, "flight string, src string, dst string, departs timestamp, arrives timestamp")).collect()
    want = {t: fewest_at_earliest(flights, a, b, ready, 60) for t, a, b, ready in trips}
    assert {r.trip: (r.arrival, len(r.flight_keys)) for r in got} == {t: w for t, w in want.items() if w}
    assert max(len(r.flight_keys) for r in got) > 2
    by_key, asked = {f[0]: f for f in flights}, {t[0]: t for t in trips}
    for r in got:
        at, ready = asked[r.trip][1], asked[r.trip][3]
        for key in r.flight_keys:
            _, src, dst, departs, arrives = by_key[key]
            assert src == at and departs >= ready
            at, ready = dst, arrives + dt.timedelta(hours=1)
        assert (at, arrives) == (asked[r.trip][2], r.arrival)


def test_long_timetables_are_searched_in_parts(spark, monkeypatch):
    """With few flights in a slot, trips go on from task to task and no task gets the whole timetable."""
    monkeypatch.setattr(rebooking, "SLOT", 12)
    monkeypatch.setattr(rebooking, "BATCH", 5)
    monkeypatch.setattr(rebooking, "TOGETHER", 2)
    rng = random.Random(5)
    flights = []
    for i in range(90):
        src, dst = rng.sample("ABCDEFG", 2)
        departs = START + dt.timedelta(minutes=30 * rng.randrange(400))
        flights.append((f"f{i}", src, dst, departs, departs + dt.timedelta(minutes=30 * rng.randrange(12))))
    trips = [(f"t{i}", *rng.choices("ABCDEFGH", k=2), START + dt.timedelta(minutes=30 * rng.randrange(300))) for i in range(40)]
    for minutes in (60, 0):
        got = rebooking.earliest_ways(
            spark, spark.createDataFrame(trips, "trip string, airport string, target string, ready timestamp"),
            spark.createDataFrame(flights, "flight string, src string, dst string, departs timestamp, arrives timestamp"), minutes).collect()
        want = {t: fewest_at_earliest(flights, a, b, ready, minutes) for t, a, b, ready in trips}
        assert {r.trip: (r.arrival, len(r.flight_keys)) for r in got} == {t: w for t, w in want.items() if w}


def test_trips_with_an_end_in_sight_write_only_their_way():
    """A trip that arrives leaves one row, however many other places can be reached before."""
    flights = [(10 + i, 20 + i, 0, i, f"f{i}") for i in range(1, 50)]
    places = [{"trip": "t", "target": "49", "airport": "0", "ready": 0, "flight_keys": []}]
    found = list(rebooking.follow(places, flights, {str(i): i for i in range(50)}, 5, 1000))
    assert [(p["ready"], p["flight_keys"], p["arrived"]) for p in found] == [(74, ["f49"], True)]


def test_travellers_on_cancelled_flights_get_a_way_or_nulls(spark):
    flights = [("1", flight("F1", "AAA", "CCC", "06:00", "08:00")), ("2", flight("F2", "AAA", "BBB", "06:00", "07:00")),
               ("3", flight("F3", "BBB", "CCC", "07:59", "08:30")), ("4", flight("F4", "BBB", "CCC", "08:00", "09:00")),
               ("5", flight("F5", "CCC", "DDD", "08:00", "09:00"))]
    ended = [(f"{DAY}_{n}", {"eventId": n, "flightNumber": n, "departureDate": DAY, "status": "CANCELLED"}) for n in ("F1", "F5")]
    logs = made_up_logs(spark, flights=flights, bookings=[(f"b{i}", booking(f"b{i}", f"F{i}")) for i in (1, 2, 5)], flight_status_updates=ended)
    got = {r.bookingId: r for r in rebooking.rebooking_options(spark, logs).collect()}
    assert set(got) == {"b1", "b5"}
    assert got["b1"].flight_keys == [f"{DAY}_F2", f"{DAY}_F4"] and got["b1"].n_flights == 2
    assert (got["b5"].arrival_ts, got["b5"].n_flights, got["b5"].flight_keys) == (None, None, None)
