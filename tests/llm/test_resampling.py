import hashlib
import math
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from changeflow.llm.resampling import BUCKETS, draw_like, with_ranks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def buckets(text):
    words = WORD.findall((text or "").translate(LOWER))
    found = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return [zlib.crc32(f.encode()) % BUCKETS for f in found], len(words)


def brute_force(docs, target, percent, min_words, seed):
    source, aim = Counter(), Counter()
    for _, text in docs:
        source.update(buckets(text)[0])
    for text in target:
        aim.update(buckets(text)[0])
    s, t = sum(source.values()), sum(aim.values())
    rows = {}
    for doc_id, text in docs:
        own, n_words = buckets(text)
        gains = [math.floor(1000 * math.log((aim[b] + 1) * (s + BUCKETS) / ((source[b] + 1) * (t + BUCKETS)))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words]
    long = sorted((-r[2], i) for i, r in rows.items() if r[3] >= min_words)
    rank = {i: k + 1 for k, (_, i) in enumerate(long[:percent * len(long) // 100])}
    return {(i, *r[:3], rank.get(i)) for i, r in rows.items()}


def test_draw_equals_a_plain_count(spark):
    texts = ["the cat Sat on the mat", "Straße und Äpfel, 3 kg!", "", None, "a", "x\ny\tz \x00 q_r", "MAT cat " * 40, "猫 が 好き 。ok"]
    docs = [(i, f"{texts[i % len(texts)] or ''} {i % 7}" if i >= len(texts) else texts[i]) for i in range(200)]
    target = ["The cat and the dog", "äpfel", None, ""]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5).withColumn("score", F.lit("other"))
    got = draw_like(df, spark.createDataFrame([(t,) for t in target], "text string"), 40, 3, 7)
    assert {tuple(r) for r in got.collect()} == brute_force(docs, target, 40, 3, 7)


def test_ranks_of_many_rows_with_ties(spark):
    rows = spark.range(20_000, numPartitions=7).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, 5).otherwise(F.xxhash64("id") % 1000).alias("score"),
        F.lit(0).alias("weight"), F.lit(0).alias("n_features"))
    got = with_ranks(rows, F.col("doc_id") % 10 > 0, segments=16).select("doc_id", "score", "rank").collect()
    ordered = sorted((r for r in got if r["doc_id"] % 10), key=lambda r: (-r["score"], r["doc_id"]))
    assert [r["rank"] for r in ordered] == list(range(1, len(ordered) + 1))
    assert all(r["rank"] is None for r in got if r["doc_id"] % 10 == 0) and len(got) == 20_000


def test_draw_from_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert draw_like(docs, docs.select("text")).collect() == []
    repeated = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    assert sorted(r["rank"] for r in draw_like(repeated, docs.select("text"), 100, 1).collect()) == [1, 2, 3]
