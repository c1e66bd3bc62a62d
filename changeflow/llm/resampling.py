"""Draws documents that resemble a target collection, each with a chance that grows with its resemblance."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changeflow.llm.blocks import stored
from changeflow.llm.words import Words, owners, split_words, text_slices

#: Features are counted in this many buckets, so all counts of a corpus are two short arrays.
BUCKETS = 10_000
#: Parts that the sorted order is cut into. Spark sorts each part apart, on disk if need be.
SEGMENTS = 256
#: What each byte of a text counts as: ASCII letters in lower case, digits and all other scripts' bytes as they are.
LETTERS = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()], np.uint8)


def plain_words(texts: pa.Array) -> Words:
    """Runs of letters and digits, ASCII letters in lower case. All characters beyond ASCII belong to words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    own = LETTERS[np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]]
    return split_words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(own)))


def feature_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and of every pair of neighbours joined by a space, and the text each is in."""
    names = [v.encode() for v in words.distinct.to_pylist()]
    single = np.fromiter(map(zlib.crc32, names), np.int64, len(names))
    spaced = [zlib.crc32(b" ", crc) for crc in single.tolist()]
    text = owners(words.first)
    left = np.flatnonzero(text[1:] == text[:-1])
    place, pairs = pd.factorize(words.codes[left] * len(names) + words.codes[left + 1])
    first, second = np.divmod(pairs, max(len(names), 1))
    double = np.fromiter((zlib.crc32(names[b], spaced[a]) for a, b in zip(first.tolist(), second.tolist())), np.int64, len(pairs))
    return np.concatenate([single[words.codes], double[place]]) % BUCKETS, np.concatenate([text, text[left]])


def count_buckets(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket. Every task sums its own before they are added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in text_slices(batches):
            total += np.bincount(feature_buckets(plain_words(part.column("text")))[0], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": held, "n": total[held]})

    rows = (texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(BUCKETS)
    out[rows["bucket"]] = rows["n"]
    return out


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier the target holds each bucket than the source, each with one more count."""
    ratio = (target + 1) * (source.sum() + BUCKETS) / ((source + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the mean gain of each text's features, rounded down; 0 without any."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = plain_words(part.column("text"))
            bucket, text = feature_buckets(words)
            n = np.bincount(text, minlength=part.num_rows)
            total = np.zeros(part.num_rows, np.int64)
            np.add.at(total, text, gains[bucket])
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n_words": np.diff(words.first),
                                              "n_features": n, "weight": total // np.maximum(n, 1)})

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def random_part(doc_id: Column, seed: int) -> Column:
    """A Gumbel-distributed number times 1000, the same for an id on every run.

    Added to the weights, it makes the highest sums a draw without replacement by exp(weight / 1000).
    """
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def with_ranks(rows: DataFrame, takes_part: Column, segments: int = SEGMENTS) -> DataFrame:
    """``rows`` with ``rank``: from 1 by falling ``score``, then by ``doc_id``; null for rows that take no part.

    Sorts in parallel by regular sampling. Each partition sorts its rows and gives every ``step``-th as a sample. The
    samples' own order gives the splitters that cut all rows into about equal segments, one shuffle brings each
    segment together, and its ranks begin after the rows of all segments before it. ``rows`` should be a stored table,
    as it is read several times. Rows equal in both take their ranks in any order.
    """
    rows = rows.withColumn("place", F.when(takes_part, F.struct((-F.col("score")).alias("score"), F.col("doc_id").alias("id"))))
    own = rows.where("place is not null").select("place")
    n, runs = own.select(F.spark_partition_id().alias("run")).agg(F.count("*"), F.countDistinct("run")).first()
    step = max(1, n // max(1, runs * segments))
    in_run = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    samples = own.sortWithinPartitions("place").withColumn("at", in_run).where((F.col("at") + 1) % step == 0)
    # At most about runs * segments samples, and one splitter for each segment.
    every = max(1, n // (step * segments))
    splitters = (samples.withColumn("at", F.row_number().over(Window.orderBy("place")))
                 .where(F.col("at") % every == 0).select("place.*").collect())
    cuts = F.array(*[F.struct(F.lit(s["score"]).cast("long").alias("score"), F.lit(s["id"]).cast("long").alias("id"))
                     for s in splitters]) if splitters else F.array().cast("array<struct<score:long,id:long>>")
    # Rows without a rank are spread over segments of their own.
    aside = -1 - F.pmod(F.xxhash64("doc_id", "weight", "n_features"), F.lit(segments)).cast("int")
    rows = rows.withColumn("segment", F.when(F.col("place").isNotNull(), F.size(F.filter(cuts, lambda s: s < F.col("place")))).otherwise(aside))
    sizes = {r["segment"]: r["n"] for r in rows.where("segment >= 0").groupBy("segment").agg(F.count("*").alias("n")).collect()}
    before = np.cumsum([0, *(sizes.get(i, 0) for i in range(len(splitters)))]).tolist()
    within = F.row_number().over(Window.partitionBy("segment").orderBy("place"))
    start = F.get(F.array(*map(F.lit, before)), F.col("segment")).cast("long")
    return rows.withColumn("rank", F.when(F.col("place").isNotNull(), start + within)).drop("place", "segment")


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """(doc_id, n_features, weight, score, rank): a draw of ``percent`` of the documents, weighted towards ``target``.

    Takes (doc_id, text) and (text). Words and pairs of words are counted in hashed buckets over all of both. A
    document's weight is the mean log ratio of its features' buckets. Only documents of ``min_words`` words and more are
    drawn; ``rank`` gives their order and is null for all others.

    Null and empty texts have no feature and weight 0. Repeated rows are documents of their own. Other columns are ignored.
    """
    gains = bucket_gains(count_buckets(target), count_buckets(docs))
    scored = document_weights(docs, gains).withColumn("score", F.col("weight") + random_part(F.col("doc_id"), seed))
    scored = stored(scored, "draw-scores")
    long_enough = F.col("n_words") >= min_words
    drawn = scored.where(long_enough).count() * percent // 100
    return with_ranks(scored, long_enough).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts."""
    return draw_like(*(spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "benchmark")))
