import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from changeflow.llm.frequent_lines import documents_with, drop_frequent_lines, fingerprints, perfect_hash, positions

WHITE = " \t\n\v\f\r"
LOWER = {i: i + 32 for i in range(65, 91)}


def brute_force(docs, least):
    def key(line):
        return line.strip(WHITE).translate(LOWER)

    count = Counter(k for _, text in docs for k in {key(x) for x in (text or "").split("\n")})
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or count[key(x)] < least]
        out.append((doc_id, len(lines), len(lines) - len(kept), None if text is None else "\n".join(kept)))
    return Counter(out)


def test_lines_equal_a_plain_count(spark):
    pick = random.Random(3)
    lines = ["Home | About", " home | about\t", "HOME | ABOUT\r", "", "  ", " ", "Ärger", "ärger", "x", *map(str, range(40))]
    docs = [(i, "\n".join(pick.choices(lines, k=pick.randrange(1, 9)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "\n\n"), (7, "x\nx\nonce"), (7, "x\nx\nonce"), (None, "x"), (203, "long line " * 50_000)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(6)
    df = df.withColumn("row_key", F.lit("a")).withColumn("frequent", F.lit(1)).withColumn("n_lines", F.lit("b"))
    got = drop_frequent_lines(df, 10, shard_lines=20)
    assert got.columns == ["doc_id", "text", "row_key", "frequent", "n_lines", "n_dropped"]
    assert Counter((r["doc_id"], r["n_lines"], r["n_dropped"], r["text"]) for r in got.collect()) == brute_force(docs, 10)


def test_no_documents(spark):
    assert drop_frequent_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_perfect_hash_numbers_all_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**64, 30_000, np.uint64))
    known, other = keys[::2], keys[1::2]
    levels = perfect_hash(known)
    at = positions(levels, known)
    assert sorted(at) == list(range(len(known)))
    assert sum(map(len, levels)) * 8 < 5 * len(known)
    prints = np.empty(len(known), np.int32)
    prints[at] = fingerprints(known)
    index = {"levels": levels, "prints": prints, "counts": np.full(len(known), 3, np.int32)}
    assert (documents_with(index, known) == 3).all() and not documents_with(index, other).any()
