"""Baggage journeys, point-in-time prices, histories and written tables, on made-up records."""

import json
import tempfile

from pyspark.sql import functions as F

from changeflow.jobs import products, sinks, travel
from changeflow.plans import products as product_plan
from changeflow.plans import stored_feeds
from changeflow.plans import travel as travel_plan
from changeflow.plans.travel import TravelLogs, booking_flight_asof, passenger_flights
from changeflow.schemas import FEED_VALUES, PRODUCT_FEEDS, TRAVEL_FEEDS
from changeflow.session import new_work_dir
from changeflow.sources.json_records import read_json_records
from tests.conftest import data_dir
from tests.logs import empty, log, ts


def scan(bag, tracking, time, status, flight="AA1"):
    return {"trackingId": tracking, "baggageId": bag, "flightNumber": flight, "departureDate": "2024-03-10",
            "scanTime": time, "airportCode": "AAA", "location": "hall", "status": status}


def test_baggage_journeys_order_scans_and_name_missing_ones(spark):
    at = "2024-03-10T%s:00Z"
    records = [
        scan("b1", "t2", at % "09:00", "UNLOADED_FROM_FLIGHT", "AA2"), scan("b1", "t1", at % "08:00", "LOADED_ON_FLIGHT"),
        scan("b1", "t1", at % "07:00", "DROPPED_OFF"),  # replaces the record before it
        scan("b2", "u1", at % "08:00", "LOADED_ON_CONNECTION_FLIGHT"), scan("b2", "u2", "no time", "HOLD_NOT_COLLECTED"),
        scan("b3", "v1", "no time", "ON_BAGGAGE_BELT"),
    ]
    logs = {f: empty(spark, f) for f in TRAVEL_FEEDS}
    logs["baggage_scans"] = log(spark, "baggage_scans", [
        (r["baggageId"], r, "2024-03-10 12:00", 0, i) for i, r in enumerate(records)] + [("b9", None, "2024-03-10 12:00", 0, 99)])
    got = {r.baggageId: r for r in travel_plan.baggage_journeys(travel_plan.TravelLogs.from_logs(logs)).collect()}
    assert set(got) == {"b1", "b2", "b3"}
    assert [(s.trackingId, s.status) for s in got["b1"].journey] == [("t1", "DROPPED_OFF"), ("t2", "UNLOADED_FROM_FLIGHT")]
    assert (got["b1"].flightNumber, got["b1"].duration_s, got["b1"].missing_scans) == ("AA2", 7200, ["LOADED_ON_FLIGHT"])
    assert [s.trackingId for s in got["b2"].journey] == ["u2", "u1"] and got["b2"].duration_s == 0
    assert got["b2"].missing_scans == ["DROPPED_OFF", "LOADED_ON_FLIGHT", "UNLOADED_FROM_FLIGHT",
                                       "IN_TRANSIT_TO_CONNECTION", "UNLOADED_FROM_CONNECTION_FLIGHT"]
    assert got["b3"].duration_s is None and got["b3"].missing_scans == ["DROPPED_OFF", "LOADED_ON_FLIGHT", "UNLOADED_FROM_FLIGHT"]


def test_prices_at_an_instant_and_their_history(spark):
    def price(value):
        none = dict.fromkeys(("discountPrice", "validFrom", "validTo"))
        return {"variantSku": "v", "currency": "EUR", "price": value, "discount": none}

    logs = {f: empty(spark, f) for f in PRODUCT_FEEDS}
    logs["variant_prices"] = log(spark, "variant_prices", [
        ("v", price(1.0), "2024-01-01 00:00", 0, 0), ("v", price(2.0), "2024-01-05 00:00", 0, 1),
        ("v", price(3.0), "2024-01-03 00:00", 0, 2),  # late: it holds from the 5th on
        ("v", None, "2024-01-08 00:00", 0, 3), ("v", None, "2024-01-08 00:00", 0, 3)])
    logs = product_plan.ProductLogs.from_logs(logs)
    for day, want in (("02", [1.0]), ("04", [1.0]), ("06", [3.0]), ("09", [])):
        assert [r.price for r in product_plan.prices_as_of(logs, f"2024-01-{day}T00:00:00Z").collect()] == want
    history = product_plan.price_history(logs).orderBy("valid_from").collect()
    assert history[0].price == 1.0 and history[0].valid_to.day == ts("2024-01-05 00:00").day


def test_written_tables_read_back(spark):
    base, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="sinks-")
    sinks.write_products(spark, base, f"{out}/products", as_of="2024-05-01T00:00:00Z")
    sinks.write_notifications(spark, base, f"{out}/notifications")
    sinks.write_rejects(spark, base, f"{out}/rejects")
    written = spark.read.parquet(f"{out}/products")
    assert written.where("key <=> value.productSku").count() == products.product_full_context(spark, base).count()
    assert {r[0].month for r in written.select("value.computedAt").distinct().collect()} == {5}
    sent = spark.read.parquet(f"{out}/notifications")
    assert sent.where("key <=> value.userDetails.userId AND value.notificationId = value.userDetails.notificationId").count() == sent.count()
    sent = sent.select("value.userDetails.*", "value.flightDetails.*", "value.seatNumber", "value.remarks")
    flat = ("userId", "email", "flightNumber", "flightStatus", "delayMinutes", "departureAirport", "seatNumber", "remarks")
    want = travel.flight_notifications(spark, base)
    assert sorted(map(repr, sent.select(*flat, "arrivalAirportName").collect())) == sorted(
        map(repr, want.select(*flat, want["arrivalAirport"].alias("arrivalAirportName")).collect()))
    assert spark.read.parquet(f"{out}/rejects/travel").count() == travel.travel_feed_quarantine(spark, base).count() > 0


def test_nested_json_records_keep_their_values(spark, tmp_path):
    """Made-up airports in two pretty-printed array files, one in a folder below."""
    records = [{"airportCode": c, "nameEnglish": n, "cityEnglish": None, "countryEnglish": "x", "translations": t} for c, n, t in (
        ("AAA", 'Quote " and \\ slash', [{"languageCode": "ru", "name": "Шереметьево", "city": "Москва", "country": None}]),
        ("BBB", "Zürich\nFlughafen", []), ("CCC", "東京 \U0001F6EB", None))]
    (tmp_path / "more").mkdir()
    (tmp_path / "a.json").write_text(json.dumps(records[:2], indent=2, ensure_ascii=False), encoding="utf-8")
    (tmp_path / "more" / "b.json").write_text(json.dumps([{**records[2], "unknown": 1}], indent=2), encoding="utf-8")
    got = read_json_records(spark, str(tmp_path), FEED_VALUES["airports"]).orderBy("airportCode").collect()
    assert [r.asDict(recursive=True) for r in got] == records


def test_stored_feeds_join_without_a_shuffle(spark):
    logs = TravelLogs.read(spark, data_dir("sf0.001"))
    path = new_work_dir(spark, "by_flight")
    stored_feeds.store_by_flight(logs, "test_by_flight", path, 5)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = stored_feeds.stored_booking_flight_asof(spark, "test_by_flight", logs)
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin [flight_key" in plan and "hashpartitioning(flight_key" not in plan
        want = booking_flight_asof(logs)
        assert got.columns == want.columns and sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    places = stored_feeds.stored_places(spark, "test_by_flight", 5)
    assert places.groupBy("flight_key").agg(F.countDistinct("part").alias("n")).where("n > 1").count() == 0
    assert places.where("feed = 'flights'").count() == passenger_flights(logs).count()
    # The part is where the record lies: Spark ends a bucket's file name with its number.
    lies = spark.table("test_by_flight_bookings").select(
        F.regexp_extract(F.input_file_name(), r"_(\d+)\.c", 1).cast("int").alias("file"), F.pmod(F.hash("flight_key"), F.lit(5)).alias("part"))
    assert lies.where("NOT file <=> part").count() == 0
