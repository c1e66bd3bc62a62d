"""Changelog folding: latest value per key, effective event time, and validity intervals.

Within a key, the highest ``offset`` wins whatever its ``ts`` (arrival order rules, as in a
compacted topic). A null value is a tombstone: it deletes the key, and the key is dropped only
*after* choosing the latest record, so an old version never comes back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Column | str = "offset",
    drop_tombstones: bool = True,
) -> DataFrame:
    """One row per key: the row with the greatest ``order``.

    Planned as a partial and final aggregate, so a hot key is reduced map-side before the
    shuffle and no group is collected whole in one task.
    """
    keys = list(keys)
    order_col = F.col(order) if isinstance(order, str) else order
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    out = (
        df.groupBy(*keys)
        .agg(F.max_by(packed, order_col).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others])
    )
    if drop_tombstones and "value" in others:
        out = out.where(F.col("value").isNotNull())
    return out


#: Offsets per run when a key's history is split; see :func:`with_eff_ts_split`.
RUN = 4096


def with_eff_ts(
    df: DataFrame, key: str = "key", ts: str = "ts", order: Sequence[str] = ("partition", "offset"),
    out: str = "eff_ts",
) -> DataFrame:
    """Add the effective event time: the running maximum of ``ts`` per key in offset order.

    A late record (``ts`` older than an earlier record of its key) takes the time of the newest
    record before it, so effective times never go backwards within a key.
    """
    w = Window.partitionBy(key).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.max(ts).over(upto))


def with_eff_ts_split(df: DataFrame, keys: Sequence[str] = ("key",)) -> DataFrame:
    """:func:`with_eff_ts` for feeds in which one key may hold much of the log.

    Each key's history is cut into runs of offsets. An aggregate takes each run's greatest ``ts``, a
    window over the runs carries it forward, and a second window works inside each run, so no task
    sorts a whole key. ``copy`` marks replays: rows equal in partition and offset to the row before.
    """
    # A null key is a group like any other, but would not meet itself in the join.
    ids = [F.coalesce(F.concat(F.lit("="), k), F.lit("")).alias(f"_{k}") for k in keys]
    names = [f"_{k}" for k in keys]
    run = F.floor(F.col("offset") / RUN).alias("_run")
    tops = df.groupBy(*ids, "partition", run).agg(F.max("ts").alias("_top"))
    before = Window.partitionBy(*names).orderBy("partition", "_run").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.withColumn("_before", F.max("_top").over(before)).where(F.col("_before").isNotNull()).drop("_top")
    by = [*names, "partition", "_run"]
    w = Window.partitionBy(*by).orderBy("offset")
    inside = F.max("ts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        df.select("*", *ids, run).join(tops, by, "left")
        .withColumn("eff_ts", F.greatest(inside, "_before"))
        .withColumn("copy", F.coalesce(F.lag("offset").over(w) == F.col("offset"), F.lit(False)))
        .select(*df.columns, "eff_ts", "copy")
    )


def with_eff_ts_distinct(
    df: DataFrame, key: str = "key", ts: str = "ts", out: str = "eff_ts"
) -> DataFrame:
    """:func:`with_eff_ts` and replay removal in one window over the key.

    A key's records live in one partition, so ordering them by (partition, offset) is offset
    order, and export replays (same partition and offset) sit next to each other: every row
    equal in both to the row before it is a copy and is dropped. This needs no shuffle beyond
    the one the effective time already takes.
    """
    w = Window.partitionBy(key).orderBy("partition", "offset")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    copy = (F.lag("partition").over(w) == F.col("partition")) & (
        F.lag("offset").over(w) == F.col("offset")
    )
    return (
        df.withColumn(out, F.max(ts).over(upto))
        .withColumn("_copy", F.coalesce(copy, F.lit(False)))
        .where(~F.col("_copy"))
        .drop("_copy")
    )
