"""The product table kept by merging increments must equal one built from all records."""

from __future__ import annotations

import pytest

from changeflow.plans import products as P
from tests.conftest import data_dir
from tests.test_products import _desc, _detail, _logs, _price, _stock


def _documents(df):
    return {r.productSku: r.c for r in df.select("productSku", P._comparable(df).alias("c")).collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_table_equals_a_full_build(spark, folder):
    logs = P.ProductLogs.read(spark, data_dir(folder))
    merged = P.product_table_merge(spark, logs)
    assert merged.groupBy("productSku").count().where("count > 1").count() == 0
    got = _documents(merged)
    assert got and got == _documents(P.product_full_context(logs))


def test_moves_deletes_and_returns_across_increments(spark):
    t0, t1, t2 = "2023-06-01 00:00", "2024-02-01 00:00", "2024-08-01 00:00"
    logs = _logs(
        spark,
        desc=[("P1", _desc("P1"), t0, 0, 1), ("P2", _desc("P2"), t0, 0, 2), ("P3", _desc("P3"), t0, 0, 3),
              ("P3", None, t1, 0, 4), ("P3", _desc("P3", "Lamp again"), t2, 0, 5), ("P4", _desc("P4"), t0, 0, 6)],
        details=[("V1", _detail("V1", "P1"), t0, 0, 1), ("V3", _detail("V3", "P3"), t0, 0, 2),
                 ("V4", _detail("V4", "P4"), t0, 0, 3), ("V1", _detail("V1", "P2"), t1, 0, 4)],
        prices=[(v, _price(v, 10.0), t0, 0, i) for i, v in enumerate(("V1", "V3", "V4"))],
        stock=[(v, _stock(v), t0, 0, i) for i, v in enumerate(("V1", "V3", "V4"))] + [("V4", None, t2, 0, 9)],
    )
    # V1 moves from P1 to P2, P3 goes and comes back, and P4 loses its only variant.
    assert {p: d.name for p, d in _documents(P.product_table_merge(spark, logs)).items()} == {
        "P2": "Lamp", "P3": "Lamp again"}
    half = P.product_table_merge(spark, logs, increments=("2024-07-01T00:00:00Z",))
    assert set(_documents(half)) == {"P2", "P4"}


def test_reading_the_table_shuffles_no_documents(spark, capsys):
    """All versions of a product lie in one bucket, so the last one is found in place."""
    merged = P.product_table_merge(spark, P.ProductLogs.read(spark, data_dir("sf0.001")))
    merged.explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan
