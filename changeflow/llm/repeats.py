"""Removal of passages that an earlier document already has, found by recompression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import blocks as B
from changeflow.llm.words import Words, hash_strings, mix, owners, split_words, window_hashes

WINDOW = 13
#: Two rounds in three shorten a text by a quarter; 16 rounds give symbols of about a hundred words.
ROUNDS = 16
NO_DOC = np.iinfo(np.int64).max
RESULT = "doc_id long, n_words long, n_removed long, kept_text string"


def recompress(words: Words, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name ever longer runs of words: the symbols' names, starts and ends.

    Each round first names runs of one symbol, then pairs of neighbours whose names fall in the left
    and right half of that round's alphabet. A name is a hash of its parts, so every task
    gives equal strings the same name, and whether two symbols merge depends on these two alone:
    equal passages get equal symbols except near their ends. No symbol spans two texts.
    """
    name = hash_strings(words.distinct)[words.codes]
    text = owners(words.first)
    start = np.arange(len(name))
    for r in range(rounds):
        if len(name) < 2:
            break
        new = np.concatenate([[True], (np.diff(name) != 0) | (np.diff(text) != 0)])
        at = np.flatnonzero(new)
        length = np.diff(at, append=len(name)).astype(np.uint64)
        name, text, start = name[at], text[at], start[at]
        name = np.where(length > 1, mix(name * np.uint64(3) + length), name)
        right = (mix(name + np.uint64(r)) & np.uint64(1)).astype(bool)
        pair = np.concatenate([~right[:-1] & right[1:] & (text[:-1] == text[1:]), [False]])
        joined = mix(name * np.uint64(0x9E3779B97F4A7C15) + np.roll(name, -1) + np.uint64(1))
        keep = ~np.concatenate([[False], pair[:-1]])
        name, text, start = np.where(pair, joined, name)[keep], text[keep], start[keep]
    return name, start, np.concatenate([start[1:], [len(words.codes)]]) if len(start) else start


def _ids(docs: pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.fill_null(docs.column("doc_id"), NO_DOC), dtype=np.int64)


def _covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in one of the spans."""
    step = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(step)[:n] > 0


class _Block:
    """A block's words, its long symbols and the document of each word."""

    def __init__(self, docs: pa.RecordBatch, window: int):
        self.words = split_words(docs.column("text"))
        self.ids = _ids(docs)
        self.doc = self.ids[owners(self.words.first)]
        name, start, end = recompress(self.words)
        long = end - start >= window
        self.start, self.end = start[long], end[long]
        self.keys, self.least, self.index = B.distinct_keys(name[long], self.doc[start[long]])

    def verified(self, answers: np.ndarray) -> np.ndarray:
        """The words inside symbols that a document with a smaller id has too."""
        seen = self.least[self.index] < self.doc[self.start]
        seen |= answers[self.index].astype(bool)
        return _covered(self.start[seen], self.end[seen], len(self.doc)), (self.start[seen], self.end[seen])

    def windows(self, spans: tuple[np.ndarray, np.ndarray], window: int) -> tuple[np.ndarray, ...]:
        """The windows that lie in no verified symbol: starts, distinct keys, least ids, index."""
        starts, keys = window_hashes(self.words, window)
        inside = _covered(spans[0], np.maximum(spans[1] - window + 1, spans[0]), len(self.doc) + 1)
        open_ = ~inside[starts]
        starts, keys = starts[open_], keys[open_]
        return starts, *B.distinct_keys(keys, self.doc[starts])


def _first(group: np.ndarray, vals: np.ndarray) -> np.ndarray:
    """Whether another block has the key in a document with a smaller id."""
    least = np.full(group.max() + 1 if len(group) else 0, NO_DOC)
    np.minimum.at(least, group, vals)
    return least[group] < vals


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop every word covered by a ``window`` of words that also starts in a smaller ``doc_id``.

    Takes (doc_id, text) and returns (doc_id, n_words, n_removed, kept_text), a row per document;
    kept words are joined by one space. Windows are judged on the input, so a passage stays in the
    first document that has it.

    Recompression names long runs of words; a name that a smaller document shares proves the
    whole run repeated at the cost of one key. Only windows outside such runs are then compared
    one by one, which finds what is left at the ends of repeats and in short ones.

    Null and empty texts have no words and keep the empty text. A repeated row is judged like any
    other; rows of one id do not count as earlier than each other. A row without an id gives way
    to all others.
    """
    packed = B.pack_blocks(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), "repeats")
    buckets = B.bucket_count(packed)

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = _Block(B.unpack(row["payload"]), window)
                yield B.to_pieces(row["block"], own.keys, own.least, buckets)

    def rest(block: int, docs: pa.RecordBatch, said: pa.Table) -> pa.Table:
        own = _Block(docs, window)
        _, spans = own.verified(B.answers_of(said))
        _, keys, least, _ = own.windows(spans, window)
        return pa.Table.from_batches([B.to_pieces(block, keys, least, buckets)])

    def cut(block: int, docs: pa.RecordBatch, said: pa.Table) -> pa.Table:
        own = _Block(docs, window)
        gone, spans = own.verified(B.answers_of(said.filter(pc.less(said["bucket"], buckets))))
        starts, _, least, index = own.windows(spans, window)
        seen = B.answers_of(said.filter(pc.greater_equal(said["bucket"], buckets)))
        again = starts[(least[index] < own.doc[starts]) | seen[index].astype(bool)]
        gone |= _covered(again, again + window, len(gone))
        removed = np.concatenate([[0], np.cumsum(gone)])
        first = own.words.first
        kept = own.words.distinct.take(pa.array(own.words.codes[~gone]))
        lists = pa.ListArray.from_arrays(pa.array(first - removed[first], pa.int32()), kept)
        return pa.table({"doc_id": docs.column("doc_id"), "n_words": np.diff(first),
                         "n_removed": np.diff(removed[first]),
                         "kept_text": pc.binary_join(lists, pa.scalar(" ", kept.type)).cast(pa.string())})

    long = B.stored(B.ask(packed.mapInArrow(symbols, B.PIECES_DDL), _first, np.int64), "repeats-long")
    short = B.ask(B.with_answers(packed, long, rest, B.PIECES_DDL), _first, np.int64)
    both = long.unionByName(short.withColumn("bucket", F.col("bucket") + buckets))
    return B.with_answers(packed, both, cut, RESULT)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's word counts and a digest of what is left without repeated passages."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
