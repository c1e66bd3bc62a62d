"""Alerts for bags left behind, from records that come late, twice and in any order."""

import os
import tempfile

from changeflow.functions.times import utc_instant
from changeflow.operators.quarantine import valid_records
from changeflow.sources.logs import Feeds, read_log_stream
from changeflow.streaming import left_bags
from tests.conftest import data_dir
from tests.logs import log

DAY = "2024-03-10"


def test_alerts_follow_late_records_and_restarts(spark):
    source, work = tempfile.mkdtemp(prefix="source-"), tempfile.mkdtemp(prefix="left-bags-")

    def scan(n, bag, time, status):
        value = {"trackingId": f"t{n}", "baggageId": bag, "flightNumber": "F1", "departureDate": DAY,
                 "scanTime": f"{DAY}T{time}:00Z", "airportCode": "AAA", "location": f"belt {n}", "status": status}
        return bag, value, f"{DAY} {time}", 0, n

    def left(n, time):
        return f"{DAY}_F1", {"flightNumber": "F1", "departureDate": DAY, "status": "DEPARTED"}, f"{DAY} {time}", 0, n

    def alerts(scans, departures):
        for feed, records in (("baggage_scans", scans), ("departure_updates", departures)):
            log(spark, feed, records).coalesce(1).write.mode("append").parquet(os.path.join(source, f"{feed}.parquet"))
        feeds = [read_log_stream(spark, source, f) for f in ("baggage_scans", "departure_updates")]
        left_bags.maintain_left_bags(*feeds, f"{work}/sink", f"{work}/checkpoint")
        return {r.baggageId: r.location for r in left_bags.read_left_bags(spark, f"{work}/sink").collect()}

    first = [scan(1, "a", "08:00", "DROPPED_OFF"), scan(2, "b", "08:10", "DROPPED_OFF"), scan(3, "c", "10:30", "DROPPED_OFF")]
    assert alerts(first, []) == {}
    assert alerts([scan(4, "b", "10:00", "LOADED_ON_FLIGHT")], [left(1, "10:00")]) == {"a": "belt 1"}
    # The flight turns out to have left earlier, before bag b was loaded. Old records come again.
    assert alerts(first, [left(2, "09:30"), left(1, "10:00")]) == {"a": "belt 1", "b": "belt 2"}
    assert alerts([scan(5, "a", "09:00", "LOADED_ON_FLIGHT"), scan(6, "b", "09:10", "IN_TRANSIT_TO_CONNECTION")], []) == {"b": "belt 6"}


def test_alerts_equal_those_of_all_records_at_once(spark):
    base, work = data_dir("sf0.01"), tempfile.mkdtemp(prefix="left-bags-")
    feeds = Feeds(spark, base)
    departed, scans = {}, {}
    for r in valid_records(feeds.log("departure_updates"), "departure_updates").where("value.status = 'DEPARTED'").collect():
        key = f"{r.value.departureDate}_{r.value.flightNumber}"
        departed[key] = min(departed.get(key, r.ts), r.ts)
    rows = valid_records(feeds.log("baggage_scans"), "baggage_scans").where("value IS NOT NULL")
    for r in rows.select("value.*", utc_instant("value.scanTime").alias("at")).where("at IS NOT NULL").collect():
        key = f"{r.departureDate}_{r.flightNumber}"
        if key in departed and r["at"] <= departed[key]:
            scans.setdefault((r.baggageId, key), []).append((r["at"], r.trackingId, r.airportCode, r.location, r.status))
    want = {k: (departed[k[1]], max(s)) for k, s in scans.items() if all(x[-1] != "LOADED_ON_FLIGHT" for x in s)}
    left_bags.maintain_left_bags(*[read_log_stream(spark, base, f) for f in ("baggage_scans", "departure_updates")],
                                 f"{work}/sink", f"{work}/checkpoint")
    got = left_bags.read_left_bags(spark, f"{work}/sink").collect()
    assert want and {(r.baggageId, r.flight_key): (r.departed_ts, r.scan_ts, r.airportCode, r.location, r.status) for r in got} == {
        k: (left, at, *rest) for k, (left, (at, _, *rest)) in want.items()}
