"""Music charts: play counts per song, per listener country and per genre, and top-five charts.

Inputs are three DataFrames: ``plays (song_id, user_id)``, ``songs (song_id, name, artist,
genre)`` and ``listeners (user_id, country)``. Counts aggregate before any join with a
dimension, and per-group top five uses a ranked window with a limit, which Spark plans as a
partial group limit before the shuffle, so a genre or country holding most songs is cut down
map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_N = 5


def plays_by_song(plays: DataFrame) -> DataFrame:
    """Play count of every song with at least one play, whether or not a song row exists."""
    return plays.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))


def plays_by_country(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    """Play count per listener country and song; plays without a known listener are dropped."""
    return (
        plays.join(listeners, "user_id", "inner")
        .groupBy("country", "song_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def plays_by_genre(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Play count per genre and song; a song determines its genre, so counts come first."""
    return plays_by_song(plays).join(songs.select("song_id", "genre"), "song_id", "inner").select(
        "genre", "song_id", "plays"
    )


def _ranked(counts: DataFrame, group: str) -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.col("plays").desc(), F.col("song_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= TOP_N)
        .select(group, "rank", "song_id", "plays")
    )


def top_songs_overall(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """The five most played songs with a song row, with name, artist and genre."""
    counts = plays_by_song(plays).join(songs, "song_id", "inner")
    top = counts.orderBy(F.col("plays").desc(), F.col("song_id").asc()).limit(TOP_N)
    w = Window.orderBy(F.col("plays").desc(), F.col("song_id").asc())
    return top.select(
        F.row_number().over(w).alias("rank"), "song_id", "plays", "name", "artist", "genre"
    )


def top_songs_by_country(plays: DataFrame, songs: DataFrame, listeners: DataFrame) -> DataFrame:
    """The five most played songs (with a song row) in each listener country."""
    counts = plays_by_country(plays, listeners).join(
        songs.select("song_id"), "song_id", "left_semi"
    )
    return _ranked(counts, "country")


def top_songs_by_genre(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """The five most played songs in each genre."""
    return _ranked(plays_by_genre(plays, songs), "genre")


def distinct_listeners_per_song_approx(plays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listeners per song with HyperLogLog sketches (relative std. error rsd).

    The sketch of a song with few listeners holds just these, so that a task can hold those of many songs.
    """
    size = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    return plays.groupBy("song_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", size)).alias("n_listeners")
    )


def top_songs_approx(plays: DataFrame, counters: int = 100_000) -> DataFrame:
    """Heavy hitters in one pass with bounded memory, from Spark's mergeable frequency sketch.

    The sketch tracks at most ``counters`` songs. Its error shrinks with their number: with
    fewer songs than three quarters of it the counts are exact.
    """
    sketch = plays.where("song_id IS NOT NULL").agg(
        F.expr(f"approx_top_k(song_id, {10 * TOP_N}, {counters})").alias("top")
    )
    top = sketch.select(F.inline("top")).orderBy(F.col("count").desc(), "item").limit(TOP_N)
    w = Window.orderBy(F.col("count").desc(), F.col("item").asc())
    return top.select(
        F.row_number().over(w).alias("rank"), F.col("item").alias("song_id"),
        F.col("count").cast("bigint").alias("plays_est"),
    )
