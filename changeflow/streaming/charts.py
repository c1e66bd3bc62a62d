"""Play counts and charts kept current while plays stream in.

Counts are a streaming aggregation in update mode: each micro-batch emits the songs whose count
changed. Charts are refreshed after every micro-batch from the folded counts and the song
table, and the chart table of the batch replaces the previous one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from changeflow.plans import charts
from changeflow.streaming.runner import BatchFolders, fold_last, read_batches, run_available

COUNT_EMISSION = StructType([StructField("song_id", LongType()), StructField("plays", LongType())])
CHART_SCHEMA = StructType([
    StructField("scope", StringType()), StructField("group_name", StringType()),
    StructField("rank", IntegerType()), StructField("song_id", LongType()),
    StructField("plays", LongType()),
])


def play_count_updates(plays: DataFrame) -> DataFrame:
    return plays.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))


def maintain_play_counts(plays: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Run the play stream into an update-mode count table under ``sink``."""
    writer = play_count_updates(plays).writeStream.outputMode("update").foreachBatch(
        BatchFolders(sink)
    )
    return run_available(writer, checkpoint)


def read_play_counts(spark: SparkSession, sink: str) -> DataFrame:
    return fold_last(read_batches(spark, sink, COUNT_EMISSION), ["song_id"]).drop("batch_id")


def chart_rows(counts: DataFrame, songs: DataFrame) -> DataFrame:
    """Top five overall and per genre from current counts, as one chart table."""
    known = counts.join(songs.select("song_id", "genre"), "song_id", "inner")
    top = known.orderBy(F.col("plays").desc(), F.col("song_id").asc()).limit(charts.TOP_N)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("plays").desc(), F.col("song_id").asc())
    overall = top.select(
        F.lit("overall").alias("scope"), F.lit(None).cast("string").alias("group_name"),
        F.row_number().over(w).alias("rank"), "song_id", "plays",
    )
    by_genre = charts._ranked(known.select("genre", "song_id", "plays"), "genre").select(
        F.lit("genre").alias("scope"), F.col("genre").alias("group_name"), "rank", "song_id",
        "plays",
    )
    return reduce(DataFrame.unionByName, [overall, by_genre])


class _RefreshCharts:
    """``foreachBatch`` target: store the batch's count updates, then rebuild the charts."""

    def __init__(self, songs: DataFrame, sink: str):
        self.songs = songs
        self.sink = sink.rstrip("/")
        self.counts = BatchFolders(f"{self.sink}/counts")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.counts(batch, batch_id)
        spark = batch.sparkSession
        so_far = read_batches(spark, f"{self.sink}/counts", COUNT_EMISSION).where(
            F.col("batch_id") <= batch_id
        )
        counts = fold_last(so_far, ["song_id"]).drop("batch_id")
        chart_rows(counts, self.songs).write.mode("overwrite").parquet(
            f"{self.sink}/charts/batch_id={batch_id}"
        )


def maintain_charts(plays: DataFrame, songs: DataFrame, sink: str, checkpoint: str):
    """Run the play stream, refreshing the chart table after every micro-batch."""
    writer = play_count_updates(plays).writeStream.outputMode("update").foreachBatch(
        _RefreshCharts(songs, sink)
    )
    return run_available(writer, checkpoint)


def read_charts(spark: SparkSession, sink: str) -> DataFrame:
    """The chart table of the latest micro-batch."""
    charts_so_far = read_batches(spark, f"{sink.rstrip('/')}/charts", CHART_SCHEMA)
    last = charts_so_far.agg(F.max("batch_id").alias("batch_id"))
    return charts_so_far.join(last, "batch_id", "inner").drop("batch_id")
