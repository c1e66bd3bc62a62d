"""Product job: hand-built edge cases and a brute-force check of the assembled documents."""

from __future__ import annotations

import collections

from changeflow.jobs import products as jobs
from changeflow.plans import products as P
from tests.logs import empty, log, ts

D = "2024-01-01 00:00"


def _price(sku, price, currency="EUR"):
    return {"variantSku": sku, "currency": currency, "price": price,
            "discount": {"discountPrice": None, "validFrom": None, "validTo": None}}


def _stock(sku, level=5, status="IN_STOCK"):
    return {"variantSku": sku, "stockLevel": level, "availabilityStatus": status,
            "lastUpdated": ts(D)}


def _detail(sku, product, variant=None):
    return {"variantSku": sku, "productSku": product, "variant": variant or {"size": "M"}}


def _desc(product, name="Lamp"):
    from tests.logs import ts

    return {"productSku": product, "name": name, "description": "d", "category": "c",
            "brand": None, "createdAt": ts(D), "updatedAt": ts(D)}


def _logs(spark, desc=(), attrs=(), details=(), prices=(), stock=()):
    return P.ProductLogs.from_logs({
        "product_descriptions": log(spark, "product_descriptions", list(desc)),
        "product_attributes": log(spark, "product_attributes", list(attrs)),
        "variant_details": log(spark, "variant_details", list(details)),
        "variant_prices": log(spark, "variant_prices", list(prices)),
        "variant_stock": log(spark, "variant_stock", list(stock)),
    })


def test_highest_offset_wins_over_newer_ts(spark):
    logs = _logs(spark, prices=[
        ("V1", _price("V1", 10.0), "2024-01-02 00:00", 0, 1),
        ("V1", _price("V1", 12.0), "2024-01-01 00:00", 0, 2),
    ])
    assert [r.price for r in P.current_prices(logs).collect()] == [12.0]


def test_tombstone_deletes_until_a_later_value(spark):
    base = [("V1", _price("V1", 10.0), D, 0, 1), ("V1", None, D, 0, 2)]
    assert P.current_prices(_logs(spark, prices=base)).count() == 0
    later = base + [("V1", _price("V1", 11.0), D, 0, 3)]
    assert [r.price for r in P.current_prices(_logs(spark, prices=later)).collect()] == [11.0]


def test_variant_needs_all_three_parts(spark):
    logs = _logs(spark, details=[("V1", _detail("V1", "P1"), D, 0, 1)],
                 prices=[("V1", _price("V1", 10.0), D, 0, 1)])
    assert P.complete_variants(logs).count() == 0


def test_document_without_attributes_has_empty_map(spark):
    logs = _logs(
        spark, desc=[("P1", _desc("P1"), D, 0, 1)],
        details=[("V1", _detail("V1", "P1"), D, 0, 1)],
        prices=[("V1", _price("V1", 10.0), D, 0, 1)], stock=[("V1", _stock("V1"), D, 0, 1)],
    )
    rows = P.product_full_context(logs).collect()
    assert len(rows) == 1 and rows[0].attributes == {}
    assert [v.variantSku for v in rows[0].variants] == ["V1"]
    assert [(o.key, o.value) for o in rows[0].variant_options] == [("size", "M")]


def test_attribute_list_keeps_every_event_map_keeps_last(spark):
    red = {"attributeId": "A1", "productSku": "P1", "attributeName": "color",
           "attributeValue": "red"}
    blue = dict(red, attributeValue="blue")
    logs = _logs(spark, attrs=[("A1", red, D, 0, 1), ("A1", blue, D, 0, 2),
                               ("A1", blue, D, 0, 2)])  # the last row is an export replay
    hist = P.attribute_history(logs).collect()
    assert [e.attributeValue for e in hist[0].events] == ["red", "blue"]
    amap = P.product_attribute_map(logs).collect()
    assert [(r.attributeValue, r.n_events) for r in amap] == [("blue", 2)]


def test_variant_move_retracts_and_adds(spark):
    logs = _logs(
        spark,
        details=[("V1", _detail("V1", "P1"), "2024-01-01 00:00", 0, 1),
                 ("V1", _detail("V1", "P2"), "2024-01-03 00:00", 0, 2)],
        prices=[("V1", _price("V1", 10.0), "2024-01-01 00:00", 0, 1)],
        stock=[("V1", _stock("V1"), "2024-01-02 00:00", 0, 1)],
    )
    moves = sorted((r.productSku, r.sign, r.feed) for r in P.variant_moves(logs).collect())
    assert moves == [("P1", -1, "variant_details"), ("P1", 1, "variant_stock"),
                     ("P2", 1, "variant_details")]
    net = collections.Counter()
    for r in P.variant_moves(logs).collect():
        net[r.productSku] += r.sign
    assert net == {"P1": 0, "P2": 1}


def test_rejects_carry_sorted_reasons(spark):
    bad = {"variantSku": "V1", "stockLevel": None, "availabilityStatus": "in_stock",
           "lastUpdated": None}
    q = P.quarantine({"variant_stock": log(spark, "variant_stock", [("V1", bad, D, 0, 1),
                                                                    ("V2", None, D, 0, 2)])})
    rows = q.collect()
    assert len(rows) == 1
    assert rows[0].reasons == ["enum:availabilityStatus", "missing:lastUpdated",
                               "missing:stockLevel"]


def test_empty_feeds_give_empty_results(spark):
    logs = P.ProductLogs.from_logs({f: empty(spark, f) for f in P.PRODUCT_FEEDS})
    assert P.product_full_context(logs).count() == 0


def test_documents_match_their_parts(spark, sf001):
    """product_full_context equals its parts assembled in Python from the simpler tables."""
    desc = {r.productSku: r for r in jobs.current_descriptions(spark, sf001).collect()}
    attrs = collections.defaultdict(dict)
    for r in jobs.product_attribute_map(spark, sf001).collect():
        attrs[r.productSku][r.attributeId] = (r.attributeName, r.attributeValue)
    variants = collections.defaultdict(list)
    for r in jobs.complete_variants(spark, sf001).collect():
        variants[r.productSku].append(r)
    expected = {}
    for sku, d in desc.items():
        if not variants.get(sku):
            continue
        vs = sorted(variants[sku], key=lambda v: v.variantSku)
        expected[sku] = (
            d.name, d.brand, attrs.get(sku, {}),
            [(v.variantSku, v.currency, v.price, v.stockLevel) for v in vs],
            [(v.variantSku, k, v.variant[k]) for v in vs for k in sorted(v.variant)],
        )
    got = {}
    for r in jobs.product_full_context(spark, sf001).collect():
        got[r.productSku] = (
            r.name, r.brand,
            {k: (a.attributeName, a.attributeValue) for k, a in r.attributes.items()},
            [(v.variantSku, v.currency, v.price, v.stockLevel) for v in r.variants],
            [(o.variantSku, o.key, o.value) for o in r.variant_options],
        )
    assert got == expected
    assert len(got) > 100


def test_json_documents_parse_back(spark, sf001):
    import json

    docs = {r.productSku: r for r in jobs.product_full_context(spark, sf001).collect()}
    for r in jobs.product_json_documents(spark, sf001).collect():
        doc = json.loads(r.json)
        d = docs[r.productSku]
        assert doc["name"] == d.name and doc["brand"] == d.brand
        assert "brand" in doc and doc["computedAt"].endswith("Z")
        assert [v["variantSku"] for v in doc["variants"]] == [v.variantSku for v in d.variants]
        assert set(doc["attributes"]) == set(d.attributes)
        for v in doc["variants"]:
            assert set(v) >= {"productSku", "variant", "price", "discount", "stockLevel"}
            assert "discountPrice" in v["discount"]


def _two_snapshot_changes(logs, t1, t2):
    """The changelog by its definition: both snapshots built separately and compared."""
    from pyspark.sql import functions as F

    timed = logs.with_eff_ts()
    old = P.product_full_context(timed.up_to(t1), t1)
    new = P.product_full_context(timed.up_to(t2), t2)
    old = old.select("productSku", P._comparable(old).alias("_old"))
    new = new.select("productSku", P._comparable(new).alias("_new"))
    joined = old.join(new, "productSku", "full_outer").where(
        ~F.col("_old").eqNullSafe(F.col("_new"))
    )
    return sorted(
        (r.productSku, "upsert" if r._new is not None else "delete", r._new)
        for r in joined.collect()
    )


def _changes(df):
    from pyspark.sql import functions as F

    rows = df.select("productSku", "op", F.when(F.col("op") == "upsert", P._comparable(df))
                     .alias("c")).collect()
    return sorted((r.productSku, r.op, r.c) for r in rows)


def test_changelog_upserts_deletes_and_skips_unchanged(spark):
    before, after = "2024-03-01 00:00", "2024-09-01 00:00"

    def part(sku, prod, t, o):
        return [(sku, _detail(sku, prod), t, 0, o)]

    logs = _logs(
        spark,
        desc=[("P1", _desc("P1"), before, 0, 1), ("P2", _desc("P2"), before, 0, 2),
              ("P1", None, after, 0, 3), ("P3", _desc("P3"), after, 0, 4)],
        details=part("V1", "P1", before, 1) + part("V2", "P2", before, 2)
        + part("V3", "P3", after, 3),
        prices=[(v, _price(v, 10.0), before, 0, i) for i, v in enumerate(("V1", "V2", "V3"))],
        stock=[(v, _stock(v), before, 0, i) for i, v in enumerate(("V1", "V2", "V3"))],
    )
    t1, t2 = "2024-07-01T00:00:00Z", "2025-01-01T00:00:00Z"
    got = _changes(P.product_changelog(logs, t1, t2))
    assert [(p, op) for p, op, _ in got] == [("P1", "delete"), ("P3", "upsert")]
    assert got == _two_snapshot_changes(logs, t1, t2)


def test_changelog_equals_two_separate_snapshots(spark):
    from tests.conftest import data_dir

    t1, t2 = "2024-07-01T00:00:00Z", "2025-01-01T00:00:00Z"
    for folder in ("sf0.001", "odd"):
        logs = P.ProductLogs.read(spark, data_dir(folder))
        got = _changes(P.product_changelog(logs, t1, t2))
        assert got == _two_snapshot_changes(logs, t1, t2)
        assert got
