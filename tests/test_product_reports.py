"""Price ranges, spellings, histories and feed counts, on records made up for the tests."""

from __future__ import annotations

import tempfile

from changeflow.jobs import travel as travel_jobs
from changeflow.plans import products as P
from changeflow.schemas import PRODUCT_FEEDS, TRAVEL_FEEDS
from tests.logs import log
from tests.test_products import D, _desc, _detail, _logs, _price, _stock


def test_price_range_and_quantiles_per_currency(spark):
    prices = [_price("V1", 10.0), _price("V2", 20.0), _price("V3", 7.0, "USD"), _price("V4", 1.0)]
    stock = [_stock("V1"), _stock("V2", 0), _stock("V3", 4, "OUT_OF_STOCK"), _stock("V4")]
    logs = _logs(
        spark, desc=[("P1", _desc("P1"), D, 0, 1)],
        # V4 belongs to a product without a description.
        details=[(f"V{i}", _detail(f"V{i}", "P1" if i < 4 else "P9"), D, 0, i) for i in range(1, 5)],
        prices=[(p["variantSku"], p, D, 0, i) for i, p in enumerate(prices)],
        stock=[(s["variantSku"], s, D, 0, i) for i, s in enumerate(stock)],
    )
    assert {tuple(r) for r in P.product_price_range(logs).collect()} == {
        ("P1", "EUR", 10.0, 20.0, 2, 1), ("P1", "USD", 7.0, 7.0, 1, 0)}
    assert {tuple(r) for r in P.price_quantiles_approx(logs).collect()} == {
        ("EUR", "c", 2, 10.0, 20.0), ("USD", "c", 1, 7.0, 7.0)}


def test_values_written_several_ways(spark):
    said = [("A1", "P1", "color", "red"), ("A2", "P2", "Color", " RED"), ("A3", "P3", "color", "blue"), ("A4", "P3", "size", "red")]
    logs = _logs(spark, attrs=[
        (a, {"attributeId": a, "productSku": p, "attributeName": n, "attributeValue": v}, D, 0, i)
        for i, (a, p, n, v) in enumerate(said)])
    rows = P.attribute_spelling_variants(logs).collect()
    assert [(r.norm_name, r.norm_value, r.spellings, r.n_products) for r in rows] == [("color", "red", [" RED", "red"], 2)]


def test_stock_history_closes_each_interval_at_the_next_record(spark):
    logs = _logs(spark, stock=[
        ("V1", _stock("V1", 5), "2024-01-03 00:00", 0, 1), ("V1", _stock("V1", 5), "2024-01-03 00:00", 0, 1),
        ("V1", _stock("V1", 4), "2024-01-01 00:00", 0, 2), ("V1", None, "2024-01-05 00:00", 0, 3)])
    rows = P.stock_history(logs).selectExpr(
        "offset", "stockLevel", "deleted", "CAST(DATE(valid_from) AS STRING)", "CAST(DATE(valid_to) AS STRING)").collect()
    # The late second record counts from when the first one held.
    assert {tuple(r) for r in rows} == {
        (1, 5, False, "2024-01-03", "2024-01-03"), (2, 4, False, "2024-01-03", "2024-01-05"), (3, None, True, "2024-01-05", None)}


def test_feed_counts_tell_replays_resends_and_late_records_apart(spark):
    base = tempfile.mkdtemp(prefix="feeds-")
    prices = [
        ("V1", _price("V1", 10.0), "2024-01-03 00:00", 0, 1), ("V1", _price("V1", 10.0), "2024-01-03 00:00", 0, 1),
        ("V1", _price("V1", 10.0), "2024-01-03 00:00", 0, 2), ("V1", _price("V1", 12.0), "2024-01-01 00:00", 0, 3),
        ("V1", None, "2024-01-04 00:00", 0, 4), ("V2", _price("V2", None), "2024-01-04 00:00", 0, 5),
    ]
    for feed in (*PRODUCT_FEEDS, *TRAVEL_FEEDS):
        log(spark, feed, prices if feed == "variant_prices" else []).write.parquet(f"{base}/{feed}.parquet")
    got = [r.asDict() for r in travel_jobs.feed_health(spark, base).collect()]
    assert got == [{"feed": "variant_prices", "n_rows": 6, "n_records": 5, "n_replayed": 1, "n_tombstones": 1, "n_resends": 1,
                    "n_late": 1, "max_lateness_s": 2 * 86400, "n_rejected": 1}]
