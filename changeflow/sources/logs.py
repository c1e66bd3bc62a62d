"""Keyed logs: every feed is a topic export with ``key, value, ts, partition, offset``.

A log is read with its declared schema, never inferred. Export replays (the same partition and
offset written twice) are copies of one record; resends (same key, value and ts under a new offset)
are distinct records.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.schemas import FEED_VALUES, envelope


def feed_path(base_dir: str, feed: str) -> str:
    return f"{base_dir.rstrip('/')}/{feed}.parquet"


def read_log(spark: SparkSession, base_dir: str, feed: str, fmt: str = "parquet") -> DataFrame:
    """Read one feed from ``base_dir`` as a batch DataFrame with its declared envelope schema."""
    schema = envelope(FEED_VALUES[feed])
    return spark.read.schema(schema).format(fmt).load(feed_path(base_dir, feed))


def read_log_stream(
    spark: SparkSession, base_dir: str, feed: str, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Read one feed as a stream from its earliest record, with its declared schema.

    The feed is ``<base_dir>/<feed>.parquet``: a folder the source watches for new files, or a
    single file, which is then picked out of ``base_dir`` by name. ``options`` pass through,
    e.g. ``maxFilesPerTrigger``.
    """
    schema = envelope(FEED_VALUES[feed])
    reader = spark.readStream.schema(schema).format(fmt)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    path = feed_path(base_dir, feed)
    local = "://" not in path or path.startswith("file:")
    if local and not os.path.isdir(path.removeprefix("file:")):
        return reader.option("pathGlobFilter", f"{feed}.{fmt}").load(base_dir)
    return reader.load(path)


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record: drops export replays, which repeat a (partition, offset) verbatim.

    Planned as a hash aggregate with a map-side partial step, so a record replayed many times
    collapses before the shuffle.
    """
    return log.dropDuplicates(["partition", "offset"])


class Feeds:
    """Reads the feeds of one folder, each once per instance."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def log(self, feed: str) -> DataFrame:
        if feed not in self._cache:
            self._cache[feed] = read_log(self.spark, self.base_dir, feed, self.fmt)
        return self._cache[feed]

    def table(self, name: str) -> DataFrame:
        """A plain table of the same folder (not a keyed log)."""
        return self.spark.read.parquet(feed_path(self.base_dir, name))


def read_table_stream(
    spark: SparkSession, base_dir: str, name: str, schema, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Read a plain table (``<base_dir>/<name>.parquet``) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    path = feed_path(base_dir, name)
    local = "://" not in path or path.startswith("file:")
    if local and not os.path.isdir(path.removeprefix("file:")):
        return reader.option("pathGlobFilter", f"{name}.{fmt}").load(base_dir)
    return reader.load(path)
