"""Traveller notices, gate changes, connections, availability and prior prices."""

import datetime as dt
from itertools import pairwise

from changeflow.jobs import travel
from changeflow.operators import changelog
from changeflow.plans import availability
from changeflow.plans.products import ProductLogs, price_history, product_full_context
from changeflow.plans.travel import TravelLogs
from changeflow.schemas import TRAVEL_FEEDS
from tests.conftest import data_dir
from tests.logs import empty, log, ts

DAY = "2024-03-10"


def flight(number, origin, target, departs, arrives):
    return {"flightNumber": number, "departureDate": DAY, "airline": "A", "departureAirport": origin,
            "arrivalAirport": target, "departureTime": f"{DAY}T{departs}:00Z", "arrivalTime": f"{DAY}T{arrives}:00Z",
            "flightCategory": "PASSENGER"}


def booking(number, flight_number):
    return {"bookingId": number, "userId": "u1", "flightNumber": flight_number, "departureDate": DAY, "seatNumber": "1A",
            "reservationCode": "R", "flightClass": "ECONOMY", "status": "BOOKED", "contactPreference": "EMAIL"}


def made_up_logs(spark, **feeds):
    logs = {f: empty(spark, f) for f in TRAVEL_FEEDS}
    for feed, values in feeds.items():
        logs[feed] = log(spark, feed, [(key, v, f"2024-03-0{i // 10 + 2} 00:0{i % 10}", 0, i) for i, (key, v) in enumerate(values)])
    return TravelLogs.from_logs(logs)


def test_effective_times_in_runs_equal_those_of_whole_keys(spark, monkeypatch):
    monkeypatch.setattr(changelog, "RUN", 3)
    rows = [("a" if i % 4 else None, ts(f"2024-01-{(i * 7) % 28 + 1:02d} 00:00"), i % 2, i // 2) for i in range(60)]
    rows += rows[5:9]  # replays
    df = spark.createDataFrame(rows, "key string, ts timestamp, partition int, offset long")
    split = changelog.with_eff_ts_split(df)
    assert sorted(map(repr, split.drop("copy").collect())) == sorted(map(repr, changelog.with_eff_ts(df).collect()))
    assert split.where("copy").count() == 4


def test_notification_history_numbers_every_notification(spark):
    base = data_dir("sf0.001")
    rows = travel.traveller_notification_history(spark, base).orderBy("userId", "position").collect()
    assert len(rows) == travel.flight_notifications(spark, base).count()
    for a, b in pairwise(rows):
        assert b.position == (a.position + 1 if a.userId == b.userId else 1)
        assert a.userId != b.userId or a.ts <= b.ts
    assert all((r.event_id is None) == (r.trigger == "booking") for r in rows)


def test_availability_agrees_with_snapshots_and_adds_up(spark):
    logs = ProductLogs.read(spark, data_dir("sf0.001"))
    timed = logs.with_eff_ts()

    def during(t1, t2):
        return {r.productSku: r for r in availability.product_availability(logs, t1, t2).collect()}

    for day in ("2023-06-01", "2024-03-01"):
        got = during(f"{day}T00:00:00.000Z", f"{day}T00:00:00.001Z")
        docs = product_full_context(timed.up_to(f"{day}T00:00:00Z")).select("productSku", "variants").collect()
        want = {d.productSku: int(any(v.availabilityStatus == "IN_STOCK" and v.stockLevel > 0 for v in d.variants)) for d in docs}
        assert want and {k: r.buyable_ms for k, r in got.items()} == want
        assert all(r.listed_ms == 1 and r.n_stockouts == r.longest_stockout_ms == 1 - r.buyable_ms for r in got.values())
    a, b, c = (f"2024-0{m}-01T00:00:00Z" for m in (1, 4, 9))
    whole, parts = during(a, c), [during(a, b), during(b, c)]
    for name in ("listed_ms", "buyable_ms"):
        assert {k: r[name] for k, r in whole.items()} == {k: sum(p[k][name] for p in parts if k in p) for k in whole}


def test_prior_prices_equal_a_search_over_all_instants(spark):
    logs = ProductLogs.read(spark, data_dir("sf0.001"))
    at, by_sku = ts("2024-07-01 00:00").astimezone().replace(tzinfo=None), {}
    for r in price_history(logs).where("not deleted").collect():
        by_sku.setdefault(r.variantSku, []).append(r)

    def charged(versions, t):
        for v in versions:
            if v.valid_from <= t and (v.valid_to is None or t < v.valid_to):
                d = v.discount
                on = bool(d and d.discountPrice is not None and (d.validFrom is None or d.validFrom <= t) and (d.validTo is None or t < d.validTo))
                return v, on, d.discountPrice if on else v.price
        return None, False, None

    want = {}
    for sku, versions in by_sku.items():
        now, on, _ = charged(versions, at)
        if on:
            edges = {t for v in versions for t in (v.valid_from, v.valid_to, *((v.discount.validFrom, v.discount.validTo) if v.discount else ())) if t}
            since = at
            for t in sorted((t for t in edges if t <= at), reverse=True):
                if not charged(versions, t)[1]:
                    break
                since = t
            start = since - dt.timedelta(days=30)
            found = [charged(versions, t) for t in {start, *(t for t in edges if start <= t < since)}]
            prices = [p for v, _, p in found if v and v.currency.strip().upper() == now.currency.strip().upper()]
            want[sku] = (since, min(prices, default=None))
    got = availability.discount_prior_prices(logs).collect()
    assert want and {r.variantSku: (r.discount_since, r.prior_price) for r in got} == want
