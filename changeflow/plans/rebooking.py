"""New ways to the destination for travellers whose flight is cancelled.

The timetable is cut into slots of about equally many flights. A search follows a batch of trips over two slots, flight by
flight in order of departure. Most trips arrive within them, so the places that they pass never leave the task. Only trips
still on the way are written down, with all places they have reached, and go on in the next two slots.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.keys import flight_key
from changeflow.functions.times import flight_instants
from changeflow.plans.travel import TravelLogs, current_bookings, current_flight_status, latest_flights
from changeflow.schemas import LIVE_BOOKING_STATUS
from changeflow.session import new_work_dir

#: Flights in a slot of the timetable.
SLOT = 50_000
#: Trips that one task gets, and those that it follows at once.
BATCH, TOGETHER = 2_000, 500
#: A traveller can be at ``airport`` and ready for the next flight at ``ready`` (microseconds), having taken ``flight_keys``.
PLACES = "trip string, target string, airport string, ready long, flight_keys array<string>, arrived boolean, slot int"
PLACES_SCHEMA = pa.schema([("trip", pa.string()), ("target", pa.string()), ("airport", pa.string()), ("ready", pa.int64()),
                           ("flight_keys", pa.list_(pa.string())), ("arrived", pa.bool_()), ("slot", pa.int32())])
NEVER = np.iinfo(np.int64).max
UNREACHED = np.iinfo(np.int32).max - 1


def follow(places: list[dict], flights: list[tuple], airports: dict[str, int], wait: int, end: int) -> Iterator[dict]:
    """Where the trips of ``places`` get with ``flights``: to their target, or to all places reached before ``end``.

    ``flights`` are (departs, arrives, src, dst, key) in order of departure, with airports as numbers. For each airport
    and trip it keeps the fewest flights that bring the traveller there in time for the next departure.
    """
    trips = {p["trip"]: p["target"] for p in places}
    column = {trip: i for i, trip in enumerate(trips)}
    target = np.array([airports[t] for t in trips.values()])
    fewest = np.full((len(airports), len(trips)), UNREACHED, np.int32)
    step = np.full(fewest.shape, -1, np.int64)
    reached = [False] * len(airports)
    arrival, final, last = np.full(len(trips), NEVER), np.full(len(trips), UNREACHED, np.int32), np.full(len(trips), -1)
    # Steps of ways: the flight taken and the step before it; the first ones stand for what a trip brings along.
    taken, previous, steps = [np.arange(len(places))], [np.full(len(places), -1)], len(places)
    # Travellers in the air, by when they are ready again; the second number only orders equal times.
    order = count()
    coming = [(p["ready"], next(order), -1, airports[p["airport"]], np.array([column[p["trip"]]]),
               np.array([len(p["flight_keys"])], np.int32), np.array([i])) for i, p in enumerate(places)]
    coming.sort(key=lambda c: c[:2])

    def land(until: int) -> None:
        nonlocal steps
        while coming and coming[0][0] <= until:
            ready, _, flight, airport, who, n, before = heappop(coming)
            there = (target[who] == airport) & (n > 0)
            new = np.where(there, (ready < arrival[who]) | (ready == arrival[who]) & (n < final[who]),
                           (n < fewest[airport, who]) & (ready <= arrival[who]))
            if not new.any():
                continue
            who, n, before, there = who[new], n[new], before[new], there[new]
            if flight >= 0:
                taken.append(np.full(len(who), flight))
                previous.append(before)
                before = np.arange(steps, steps + len(who))
                steps += len(who)
            arrival[who[there]], final[who[there]], last[who[there]] = ready, n[there], before[there]
            fewest[airport, who[~there]], step[airport, who[~there]] = n[~there], before[~there]
            reached[airport] = True

    for departs, leaving in groupby(enumerate(flights), key=lambda f: f[1][0]):
        land(departs)
        if arrival.max() < departs:
            break
        leaving = list(leaving)
        while True:
            for i, (_, arrives, src, dst, _) in leaving:
                if reached[src]:
                    n = fewest[src] + 1
                    who = np.flatnonzero((n < np.where(target == dst, final, fewest[dst])) & (arrival >= departs))
                    if len(who):
                        heappush(coming, (arrives + wait, next(order), i, dst, who, n[who], step[src, who]))
            if not coming or coming[0][0] > departs:
                break
            land(departs)  # flights that take no time, with no time between
    land(end - 1)
    taken, previous = np.concatenate(taken), np.concatenate(previous)

    def way(at: int) -> list[str]:
        keys = []
        while at >= len(places):
            keys.append(flights[taken[at]][4])
            at = previous[at]
        return places[at]["flight_keys"] + keys[::-1]

    names, codes = list(trips), list(airports)

    def place(i: int, airport: int, ready: int, keys: list[str], arrived: bool = False) -> dict:
        return {"trip": names[i], "target": trips[names[i]], "airport": codes[airport], "ready": int(ready), "flight_keys": keys,
                "arrived": arrived}

    for i in np.flatnonzero(arrival < NEVER).tolist():
        yield place(i, target[i], arrival[i], way(last[i]), True)
    if end == NEVER:
        return
    for airport, i in np.argwhere((fewest < UNREACHED) & (arrival == NEVER)).tolist():
        yield place(i, airport, end, way(step[airport, i]))
    for ready, _, flight, airport, who, _, before in coming:
        for i, at in zip(who.tolist(), before.tolist()):
            if arrival[i] == NEVER:
                yield place(i, airport, ready, way(at) + ([flights[flight][4]] if flight >= 0 else []))


def search(bounds: list[int], wait: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """The search of one batch of trips over the two slots from its own; ``bounds`` are the times between slots."""

    def batch(key: tuple, places: pa.Table, flights: pa.Table) -> pa.Table:
        slot = key[0].as_py()
        end = bounds[slot + 1] if slot + 1 < len(bounds) else NEVER
        names = {*places["airport"].to_pylist(), *places["target"].to_pylist(), *flights["src"].to_pylist(), *flights["dst"].to_pylist()}
        airports = {name: i for i, name in enumerate(sorted(names))}
        flights = flights.sort_by("departs")
        timetable = [(departs, arrives, airports[src], airports[dst], flight) for departs, arrives, src, dst, flight in zip(
            *(flights[c].to_pylist() for c in ("departs", "arrives", "src", "dst", "flight")))]
        found, trips = [], groupby(places.sort_by([("trip", "ascending")]).to_pylist(), key=lambda p: p["trip"])
        trips = sorted((list(own) for _, own in trips), key=lambda own: own[0]["ready"])
        for i in range(0, len(trips), TOGETHER):
            together = [p for own in trips[i:i + TOGETHER] for p in own]
            found.append(pa.Table.from_pylist([p | {"slot": slot + 2} for p in follow(together, timetable, airports, wait, end)], PLACES_SCHEMA))
        return pa.concat_tables(found) if found else PLACES_SCHEMA.empty_table()

    return batch


def earliest_ways(spark: SparkSession, trips: DataFrame, flights: DataFrame, minutes: int = 60) -> DataFrame:
    """(trip, arrival, flight_keys): for each trip the way that arrives first, and of those one with the fewest flights.

    ``trips`` has (trip, airport, target, ready), ``flights`` (flight, src, dst, departs, arrives). Between two flights of a
    way lie at least ``minutes``. The search ends when every trip has arrived or the timetable is over.
    """
    work, wait = new_work_dir(spark, "rebooking"), minutes * 60_000_000
    flights.select("flight", "src", "dst", F.unix_micros("departs").alias("departs"), F.unix_micros("arrives").alias("arrives")).dropna(
        ).write.parquet(f"{work}/flights")
    flights = spark.read.parquet(f"{work}/flights")
    slots = flights.count() // SLOT + 1
    bounds = sorted({int(b) for b in flights.approxQuantile("departs", [i / slots for i in range(1, slots)], 0.2 / slots)}) if slots > 1 else []

    def slot(time: str) -> Column:
        return F.size(F.filter(F.lit(bounds).cast("array<long>"), lambda b: b <= F.col(time)))

    dealt = flights.withColumn("slot", F.explode(F.array(slot("departs"), slot("departs") - 1)))
    # Trips to where no flight goes any more would be followed to the end of the timetable.
    open_ = flights.groupBy(F.col("dst").alias("target")).agg(F.max("departs").alias("latest"))
    places = trips.select("trip", "target", "airport", F.unix_micros("ready").alias("ready")).dropna().join(open_, "target").where(
        "ready <= latest").select("trip", "target", "airport", "ready", F.array().cast("array<string>").alias("flight_keys"), slot("ready").alias("slot"))
    places.withColumn("arrived", F.lit(False)).write.parquet(f"{work}/places-0")
    passes = [f"{work}/places-0"]

    def waiting() -> DataFrame:
        return spark.read.schema(PLACES).parquet(passes[-1]).where("NOT arrived")

    def batches() -> DataFrame:
        return F.broadcast(waiting().groupBy("slot").agg(F.ceil(F.count_distinct("trip") / BATCH).cast("int").alias("batches")))

    while not waiting().isEmpty():
        own = waiting().join(batches(), "slot").withColumn("batch", F.pmod(F.xxhash64("trip"), "batches").cast("int"))
        known = dealt.join(batches(), "slot").withColumn("batch", F.explode(F.sequence(F.lit(0), F.col("batches") - 1)))
        found = own.groupBy("slot", "batch").cogroup(known.groupBy("slot", "batch")).applyInArrow(search(bounds, wait), PLACES)
        found.write.parquet(f"{work}/places-{len(passes)}")
        passes.append(f"{work}/places-{len(passes)}")
    return spark.read.schema(PLACES).parquet(*passes).where("arrived").select("trip", F.timestamp_micros(F.col("ready") - wait).alias("arrival"), "flight_keys")


def rebooking_options(spark: SparkSession, logs: TravelLogs, minutes: int = 60) -> DataFrame:
    """For each live booking on a cancelled flight, the way that reaches its destination earliest.

    A way takes current flights that are neither cancelled nor diverted, the first no earlier than the cancelled one,
    with at least ``minutes`` between two. Without a way the last three columns are null. Seats aren't counted.
    """
    _, departs, arrives = flight_instants(F.col("departureDate"), F.col("departureTime"), F.col("arrivalTime"))
    status = current_flight_status(logs).select("flight_key", "status")
    flights = latest_flights(logs).select(
        "flight_key", "departureAirport", "arrivalAirport", departs.alias("departs"), arrives.alias("arrives")).join(status, "flight_key", "left")
    usable = flights.where("(status IS NULL OR status NOT IN ('CANCELLED', 'DIVERTED')) AND departs <= arrives").select(
        F.col("flight_key").alias("flight"), F.col("departureAirport").alias("src"), F.col("arrivalAirport").alias("dst"), "departs", "arrives")
    bookings = current_bookings(logs).where(F.col("status").isin(*LIVE_BOOKING_STATUS)).select(
        "bookingId", "userId", flight_key("").alias("flight_key"))
    stranded = bookings.join(flights.where("status = 'CANCELLED'").drop("status", "arrives"), "flight_key")
    trips = stranded.select(F.col("flight_key").alias("trip"), F.col("departureAirport").alias("airport"),
                            F.col("arrivalAirport").alias("target"), F.col("departs").alias("ready")).distinct()
    ways = earliest_ways(spark, trips, usable, minutes).withColumnRenamed("trip", "flight_key")
    return stranded.join(ways, "flight_key", "left").select(
        "bookingId", "userId", "flight_key", "departureAirport", "arrivalAirport", F.col("departs").alias("scheduled_departure"),
        F.col("arrival").alias("arrival_ts"), F.when(F.col("arrival").isNotNull(), F.size("flight_keys")).alias("n_flights"), "flight_keys")
