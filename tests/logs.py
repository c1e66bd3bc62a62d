"""Building small keyed logs by hand for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import ArrayType, MapType, StructType

from changeflow.schemas import FEED_VALUES, envelope


def _to_row(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, StructType):
        return tuple(_to_row(value.get(f.name), f.dataType) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return [_to_row(v, dtype.elementType) for v in value]
    if isinstance(dtype, MapType):
        return dict(value)
    return value


def ts(text: str) -> dt.datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM[:SS]``."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def log(spark, feed: str, records: list[tuple]):
    """``records`` are ``(key, value dict or None, ts text, partition, offset)``."""
    vtype = FEED_VALUES[feed]
    rows = [(k, _to_row(v, vtype), ts(t), p, o) for k, v, t, p, o in records]
    return spark.createDataFrame(rows, envelope(vtype))


def empty(spark, feed: str):
    return log(spark, feed, [])
