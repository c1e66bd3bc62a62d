"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import blocks as B
from changeflow.llm.components import connected
from changeflow.llm.signature_tree import SignatureTree
from changeflow.llm.words import mix, owners, split_words, window_hashes

SHINGLE = 5
PERCENT = 80
#: Bytes of shingle sets that one task compares; larger groups are compared part by part.
GROUP_BYTES = 64 << 20
#: Document frequencies are kept for the upper 44 bits of a shingle's hash: shingles that share them
#: count as one, which can only let more documents through to the exact comparison.
COUNTED = np.uint64(0xFFFFFFFFFFF00000)
SETS = "doc_id long, n_shingles long, node long, tokens binary, prefix array<long>"


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's sorted, distinct shingle hashes, one after the other, and where each set begins."""
    words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    text, length = owners(words.first), np.diff(words.first)
    starts, keys = window_hashes(words, size)
    found = [(text[starts], keys)]
    for short in range(1, size):
        if (length == short).any():
            starts, keys = window_hashes(words, short)
            whole = length[text[starts]] == short
            found.append((text[starts][whole], mix(keys[whole] + np.uint64(short))))
    text, keys = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(keys)
    order = order[np.argsort(text[order].astype(np.min_scalar_type(len(length))), kind="stable")]
    text, keys = text[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (np.diff(keys) != 0) | (np.diff(text) != 0)
    return keys[new], np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=len(length)))])


def _names(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash for each set; equal sets have equal ones."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys + np.uint64(1)), dtype=np.uint64)])
    return mix(total[first[1:]] - total[first[:-1]]).view(np.int64)


def _frequency(group: np.ndarray, vals: np.ndarray) -> np.ndarray:
    """The binary logarithm, rounded up, of the number of sets that hold a key; 0: a single one."""
    return np.ceil(np.log2(np.bincount(group, weights=vals)))[group]


def shingle_table(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's set size and name, and for those that may have a partner, the set itself.

    A linked document shares ``percent`` of its shingles, so one with more shingles of its own is
    out. Of the others, two linked ones have a shingle in common among the rarest
    ``100 - percent`` percent of each (``prefix``).
    """
    packed = B.pack_blocks(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), "shingles")
    buckets = B.bucket_count(packed)

    def counted(docs: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        keys, first = shingle_sets(docs.column("text"), size)
        names = _names(keys, first)
        once = np.zeros(len(names), bool)
        once[np.unique(names, return_index=True)[1]] = True
        seen, _, index = B.distinct_keys(keys & COUNTED, np.zeros(len(keys), np.int64))
        sets = np.bincount(index, weights=np.repeat(once, np.diff(first)), minlength=len(seen))
        return keys, first, names, once, seen, index, sets.astype(np.uint32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                *_, seen, _, sets = counted(B.unpack(row["payload"]))
                yield B.to_pieces(row["block"], seen, sets, buckets)

    def choose(block: int, docs: pa.RecordBatch, said: pa.Table) -> pa.Table:
        keys, first, names, once, _, index, _ = counted(docs)
        level = B.answers_of(said)[index]
        rows = []
        shared = np.concatenate([[0], np.cumsum(level > 0)])
        shared = shared[first[1:]] - shared[first[:-1]]
        length = np.diff(first)
        for i, doc in enumerate(docs.column("doc_id").to_pylist()):
            row = {"doc_id": doc, "n_shingles": int(length[i]), "node": int(names[i]) if length[i] else None}
            if length[i] and once[i] and 100 * shared[i] >= percent * length[i]:
                own, rank = keys[first[i]:first[i + 1]], level[first[i]:first[i + 1]]
                most = length[i] - -(-percent * length[i] // 100) + 1
                rarest = np.argsort(rank, kind="stable")[:most]
                row |= {"tokens": own.tobytes(), "prefix": own[rarest[rank[rarest] > 0]].view(np.int64)}
            rows.append(row)
        return pa.Table.from_pylist(rows, schema=pa.schema([
            ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("tokens", pa.binary()),
            ("prefix", pa.list_(pa.int64()))]))

    answers = B.ask(packed.mapInArrow(count, B.PIECES_DDL), _frequency, np.uint32)
    return B.stored(B.with_answers(packed, answers, choose, SETS), "shingle-sets")


def links(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): pairs of linked sets, enough of them to connect every component of links."""
    tokens = sets.select("node", F.explode("prefix").alias("token")).distinct()
    least = tokens.groupBy("token").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a < z")
    groups = connected(tokens.join(least, "token").select("a", F.col("node").alias("b")))
    parts = (
        sets.where("tokens is not null").groupBy("node").agg(F.first("tokens").alias("tokens"))
        .join(groups, "node")
    )
    size = parts.groupBy("root").agg(F.ceil(F.sum(F.length("tokens")) / GROUP_BYTES).cast("int").alias("parts"))
    own = F.pmod("node", F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_except(F.sequence(F.lit(0), F.col("parts") - 1), F.array(own))))
    dealt = (
        parts.join(size, "root").select("root", "node", "tokens", own.alias("own"), other.alias("other"))
        .select("root", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "node", "tokens")
    )

    def compare(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_pylist()
        tree = SignatureTree([np.frombuffer(t, np.uint64) for t in table["tokens"].to_pylist()])
        found = [(nodes[i], nodes[j]) for i, j in tree.links(percent)]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})

    return dealt.groupBy("root", "x", "y").applyInArrow(compare, "a long, b long")


def similar_groups(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id): which documents are linked, directly or through others.

    Takes (doc_id, text). Two documents link when the Jaccard similarity of their sets of ``size``
    lower-cased words reaches ``percent``; a shorter text is one shingle. ``component_id`` is the
    smallest ``doc_id`` reachable. Documents with equal sets count as one until the end, so a
    group of copies costs a row per copy.

    Null and empty texts have no shingles, link with nothing and keep their own id. Repeated rows
    give repeated results. No link is estimated or capped.
    """
    sets = shingle_table(docs, size, percent)
    roots = connected(links(sets, percent))
    placed = sets.select("doc_id", "n_shingles", "node").join(roots, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "node").alias("root"))
    # As a table of its own, it lets adaptive execution split the join at a root with very many documents.
    least = B.stored(placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least")), "least-ids")
    return placed.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the number of its shingles and its group of near-duplicates."""
    return similar_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))
