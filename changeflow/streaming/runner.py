"""Running streams to completion and keeping their results in idempotent per-batch folders.

Sinks written with ``foreachBatch`` put each micro-batch in ``<sink>/batch_id=<n>`` and replace
that folder when a batch is replayed after a failure, so a restart from the checkpoint never
duplicates rows. Tables maintained by a stream are read back by folding those batches: the
last emission per key wins, and a tombstone deletes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.errors import AnalysisException


class BatchFolders:
    """``foreachBatch`` target: writes ``transform(batch)`` to ``<path>/batch_id=<n>``."""

    def __init__(self, path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path.rstrip("/")
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.transform(batch) if self.transform else batch
        out.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All batches written by :class:`BatchFolders` (with ``batch_id``); empty if none yet."""
    full = StructType([*schema.fields, StructField("batch_id", LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def fold_last(batches: DataFrame, keys: Sequence[str], order: Sequence[str] = ("batch_id",)):
    """The last emission per key across batches (tombstones kept; filter them afterwards)."""
    keys = list(keys)
    others = [c for c in batches.columns if c not in keys]
    return (
        batches.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_r"))
        .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])
    )


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start ``writer`` on everything available now, wait for it, and return the query."""
    query = (
        writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return query


# Map states and timers need this state store.
KEYED_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def run_keyed(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """:func:`run_available` for a stream that keeps keyed state, whatever store the session prefers."""
    before = spark.conf.get(KEYED_STORE[0])
    spark.conf.set(*KEYED_STORE)
    try:
        return run_available(writer, checkpoint)
    finally:
        spark.conf.set(KEYED_STORE[0], before)
