"""Compare a Spark result with DuckDB SQL over the same Parquet tables, row for row."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list) and v and all(isinstance(x, tuple) for x in v):
        # Arrow maps come back as lists of (key, value) tuples; entry order is free.
        return tuple(sorted((tuple(_norm(y) for y in x) for x in v), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(sql: str, base_dir: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    tbl = con.sql(sql).to_arrow_table()
    cols = tbl.column_names
    return cols, [tuple(_norm(r[c]) for c in cols) for r in tbl.to_pylist()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    tbl = df.toArrow()
    cols = tbl.column_names
    return cols, [tuple(_norm(r[c]) for c in cols) for r in tbl.to_pylist()]


ALL_TABLES = [
    "product_descriptions", "product_attributes", "variant_details", "variant_prices",
    "variant_stock", "airports", "flights", "bookings", "flight_status_updates",
    "departure_updates", "baggage_scans", "lineitem", "orders", "part", "customer", "nation",
]


def assert_same(df, sql: str, base_dir: str) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, base_dir, ALL_TABLES)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_sorted = sorted(s_rows, key=repr)
    d_sorted = sorted(d_rows, key=repr)
    assert len(s_sorted) == len(d_sorted), (len(s_sorted), len(d_sorted))
    for a, b in zip(s_sorted, d_sorted):
        assert a == b, f"\nspark:  {a}\nduckdb: {b}"
    return len(s_rows)
