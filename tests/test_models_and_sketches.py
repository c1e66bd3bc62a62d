"""The heavy-hitter summary against exact counts, and the delay model against a held-out set."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from changeflow.plans.charts import top_songs_approx
from changeflow.plans.models import delay_minutes_model
from changeflow.plans.travel import TravelLogs
from changeflow.schemas import TRAVEL_FEEDS
from tests.logs import empty, log


def test_heavy_hitters_rank_the_most_played_songs(spark):
    songs = [1] * 500 + [3] * 200 + [2] * 200 + [4] * 100 + [5] * 90 + [6] * 80 + list(range(10, 3000))
    songs += [None] * 400  # plays without a song do not count
    plays = spark.createDataFrame([(i,) for i in songs], "song_id long").repartition(4)
    got = [tuple(r) for r in top_songs_approx(plays).collect()]
    assert got == [(1, 1, 500), (2, 2, 200), (3, 3, 200), (4, 4, 100), (5, 5, 90)]
    assert top_songs_approx(plays.limit(0)).count() == 0


def _flight(number, date, airline):
    return {
        "flightNumber": number, "departureDate": date, "airline": airline,
        "departureAirport": "AAA", "arrivalAirport": "BBB",
        "departureTime": f"{date}T10:00:00Z", "arrivalTime": f"{date}T12:00:00Z",
        "flightCategory": "PASSENGER",
    }


def _delay(event, number, date, minutes):
    return {
        "eventId": event, "flightNumber": number, "departureDate": date, "status": "DELAYED",
        "newDepartureTime": None, "newArrivalTime": None, "delayMinutes": minutes,
        "remarks": None,
    }


def test_delay_model_beats_the_mean_on_later_departures(spark):
    # Made-up flights: one airline is late by about an hour, the other by about ten minutes.
    flights, updates = [], []
    start = dt.date(2024, 3, 1)
    for day in range(40):
        date = (start + dt.timedelta(days=day)).isoformat()
        for j, (number, airline, base) in enumerate([("AA100", "AA", 60), ("BB200", "BB", 10)]):
            offset = day * 2 + j
            flights.append((f"{date}_{number}", _flight(number, date, airline),
                            f"{date} 00:00", 0, offset))
            updates.append((f"{date}_{number}", _delay(f"e{offset}", number, date,
                                                        base + day % 3),
                            f"{date} 08:00", 0, offset))
    logs = {f: empty(spark, f) for f in TRAVEL_FEEDS}
    logs["flights"] = log(spark, "flights", flights)
    logs["flight_status_updates"] = log(spark, "flight_status_updates", updates)
    out = delay_minutes_model(TravelLogs.from_logs(logs))
    errors = out.agg(
        F.avg(F.abs(F.col("predicted") - F.col("delayMinutes"))).alias("model"),
        F.avg(F.abs(F.col("baseline") - F.col("delayMinutes"))).alias("mean"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert errors["n"] > 0
    assert errors["model"] < 0.2 * errors["mean"]
