"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.labels import fit_logistic, fold, learning_rows, sigmoid
from changeflow.llm.words import hash_strings, mix, owners, split_words, text_slices

#: Labelled documents that the class models and the scale are learnt from, at most, and the longest one in
#: characters that the class models take. Both bound what is sent to every task.
LABELLED, LONGEST = 20_000, 10_000
DISCOUNT = 0.75
#: A word at least e**2.5 times likelier in toxic text, whatever stands before it, is evidence by itself, even
#: in a long text. Pairs don't count for this: a rare word before makes any word after it look unusual.
MARKED = 2.5
THRESHOLD = 0.5
#: Stands before a text's first word.
START = np.int64(0)
#: The words before a word are counted in a part for each so many times that the labelled texts hold the word, and
#: those before all words outside the labelled texts in a fixed number of parts.
PART_WORDS, OTHER_PARTS = 1000, 4096
#: A task joins the pairs of its texts before it sends them on, as soon as it holds so many.
HELD_PAIRS = 1 << 22
#: Bytes of text that are read together. The numbers of its words take some ten times as much.
PART_BYTES = 2 << 20
#: Pairs whose ratios are worked out together, as the steps between need several times their memory.
RATIO_PAIRS = 1 << 18
#: In these counts a known word before goes by its number, and any other by this bit and 30 bits of its name.
OTHER = 1 << 30


def named_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The 64-bit names of the distinct words, each word's place among them, and each text's first word."""
    words = split_words(pc.utf8_lower(pc.fill_null(texts, "")))
    trimmed = pc.utf8_trim(words.distinct, ".,;:!?\"'()[]%&$#*|-")
    return mix(hash_strings(trimmed)).view(np.int64), words.codes, words.first


def before_each(words: np.ndarray, first: np.ndarray, start: int) -> np.ndarray:
    """The word before each word; ``start`` where a text begins."""
    before = np.roll(words, 1)
    before[first[:-1][np.diff(first) > 0]] = start
    return before


def count_pairs(docs: DataFrame) -> dict[str, np.ndarray]:
    """Columns (before, word, ordinary, toxic): how often each pair of words occurs in texts of either label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, size=PART_BYTES):
            names, codes, first = named_words(part.column("text"))
            words, toxic = names[codes], np.asarray(part.column("label"))[owners(first)]
            pairs = pa.table({"before": before_each(words, first, START), "word": words, "ordinary": 1 - toxic, "toxic": toxic})
            sums = pairs.group_by(["before", "word"]).aggregate([("ordinary", "sum"), ("toxic", "sum")])
            yield from sums.select(["before", "word", "ordinary_sum", "toxic_sum"]).rename_columns(pairs.column_names).to_batches()

    pairs = docs.select("text", F.col("label").cast("long")).mapInArrow(count, "before long, word long, ordinary long, toxic long")
    sums = pairs.groupBy("before", "word").agg(*[F.sum(c).cast("int").alias(c) for c in ("ordinary", "toxic")]).toArrow()
    counts = {name: sums[name].to_numpy() for name in sums.column_names}
    # Arrow would keep the memory of the table, which is as large as the counts.
    del sums
    pa.default_memory_pool().release_unused()
    return counts


def places(known: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Where each name stands in the sorted ``known``; one past the end for others."""
    at = np.searchsorted(known, names)
    return np.where(known[np.minimum(at, len(known) - 1)] == names, at, len(known))


def count_contexts(docs: DataFrame, known: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """After how many different words each known word occurs in all documents; the last count is of all other words as one.

    ``weight`` says how often each word occurs in some of the documents. By it, the words before a frequent
    word are dealt to many parts, so that no task counts all of them.
    """
    ends = np.cumsum(np.append(weight // PART_WORDS + 1, OTHER_PARTS))
    shared = docs.sparkSession.sparkContext.broadcast((known, ends))

    def by_part(held: list[np.ndarray]) -> pa.RecordBatch:
        pair = np.unique(np.concatenate(held))
        cuts = np.flatnonzero(np.diff(pair >> 32, prepend=-1))
        contexts = pa.ListArray.from_arrays(np.append(cuts, len(pair)).astype(np.int32), pa.array((pair & 0xFFFFFFFF).astype(np.int32)))
        return pa.RecordBatch.from_pydict({"part": (pair[cuts] >> 32).astype(np.int32), "contexts": contexts})

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ends = shared.value
        held = []
        for part in text_slices(batches, size=PART_BYTES):
            names, codes, first = named_words(part.column("text"))
            word = places(known, names)
            number = np.where(word < len(known), word, names & OTHER - 1 | OTHER)
            before = before_each(number[codes], first, np.searchsorted(known, START))
            own = (ends[word] - 1)[codes] - before % np.diff(ends, prepend=0)[word][codes]
            held.append(np.unique(own << 32 | before))
            if sum(map(len, held)) > HELD_PAIRS:
                yield by_part(held)
                held = []
        if held:
            yield by_part(held)

    found = docs.select("text").mapInArrow(pairs, "part int, contexts array<int>").repartition("part").select(
        "part", F.explode("contexts").alias("context")).groupBy("part").agg(F.count_distinct("context").alias("n")).toArrow()
    word = np.searchsorted(ends, found["part"].to_numpy(), side="right")
    return np.maximum(np.bincount(word, weights=found["n"].to_numpy(), minlength=len(ends)), 1)


class Ratios(NamedTuple):
    """log p(word | before, toxic) - log p(word | before, ordinary), in a form that holds seen pairs only.

    ``pairs`` are the sorted numbers of seen pairs, with their ratio in ``seen``. The ratio of any other pair
    is ``after[before] + alone[word]``. The last entries of these two are for words outside ``known``.
    """

    known: np.ndarray
    alone: np.ndarray
    after: np.ndarray
    pairs: np.ndarray
    seen: np.ndarray

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's ratio after the word before it and by itself, and each text's first word."""
        names, codes, first = named_words(texts)
        word = places(self.known, names)[codes]
        before = before_each(word, first, np.searchsorted(self.known, START))
        pair = before * len(self.alone) + word
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        alone = self.alone[word]
        return np.where(self.pairs[at] == pair, self.seen[at], self.after[before] + alone), alone, first


def log_ratios(counts: dict[str, np.ndarray], known: np.ndarray, contexts: np.ndarray) -> Ratios:
    """Compare an interpolated Kneser-Ney bigram model of each class.

    A pair backs off to the number of different words that the word follows in its class, and that to
    the same number in the whole corpus, which both classes share. So words that are rare in both weigh little.
    """
    before, word = places(known, counts["before"]), places(known, counts["word"])
    size, shared = len(known) + 1, contexts / contexts.sum()
    alone, after, seen = np.zeros(size), np.zeros(size), np.zeros(len(word))
    for sign, own in ((-1, counts["ordinary"]), (1, counts["toxic"])):
        follows = np.bincount(word[own > 0], minlength=size)
        kinds, total = np.bincount(before[own > 0], minlength=size), np.bincount(before, weights=own, minlength=size)
        single = (np.maximum(follows - DISCOUNT, 0) + DISCOUNT * (follows > 0).sum() * shared) / follows.sum()
        rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
        alone += sign * np.log(single)
        after += sign * np.log(rest)
        for at in range(0, len(word), RATIO_PAIRS):
            part = slice(at, at + RATIO_PAIRS)
            b, w = before[part], word[part]
            seen[part] += sign * np.log(np.maximum(own[part] - DISCOUNT, 0) / np.maximum(total[b], 1) + rest[b] * single[w])
    pairs = before * size + word
    del before, word
    order = np.argsort(pairs)
    return Ratios(known, alone.astype(np.float32), after.astype(np.float32), pairs[order], seen.astype(np.float32)[order])


def _features(ratio: np.ndarray, marked: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The mean log ratio, and what marked words add to it, by length and in all.

    The mean alone mostly tells languages and topics apart, as an insult is one word in a hundred.
    """
    n = np.maximum(n, 1)
    return np.column_stack([ratio / n, marked / n, marked / np.sqrt(n), np.log1p(marked)])


def toxicity_scores(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> DataFrame:
    """(doc_id, score): how likely each document is toxic, from 0 to 1.

    ``docs`` has (doc_id, text), ``labels`` (doc_id, toxic). Counts of the shared backoff come from
    all documents; the class models learn from at most ``most`` labelled ones of folds 2 to 4, and the
    scale of the score from fold 1. Fold 0 is never learnt from.

    Null and empty texts get the score of a text without evidence. Without labels of both classes every score is 0.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    labelled = docs.join(F.broadcast(learning_rows(labels, "toxic", most).select("doc_id", F.col("label").cast("int"), "fold")), "doc_id")
    counts = count_pairs(labelled.where((F.col("fold") > 1) & (F.length("text") <= LONGEST)))
    if not counts["ordinary"].any() or not counts["toxic"].any():
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    known = np.unique(np.append(counts["word"], START))
    weight = np.bincount(places(known, counts["word"]), weights=counts["ordinary"] + counts["toxic"], minlength=len(known)).astype(np.int64)
    model = spark.sparkContext.broadcast(log_ratios(counts, known, count_contexts(docs, known, weight)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, size=PART_BYTES):
            own, alone, first = model.value.of(part.column("text"))
            total, high = (np.concatenate([[0.0], np.cumsum(x, dtype=np.float64)]) for x in (own, np.maximum(alone - MARKED, 0)))
            yield pa.RecordBatch.from_pydict({
                **{c: part.column(c) for c in part.schema.names if c != "text"},
                "ratio": np.diff(total[first]), "marked": np.diff(high[first]), "n": np.diff(first)})

    rows = labelled.where("fold = 1").select("label", "text").mapInArrow(
        score, "label int, ratio double, marked double, n long").toPandas()
    if rows["label"].nunique() < 2:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    weights = fit_logistic(_features(*(rows[c].values for c in ("ratio", "marked", "n"))), rows["label"].values)

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in score(batches):
            x = _features(*(part.column(c).to_numpy() for c in ("ratio", "marked", "n")))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": part.column("doc_id"), "score": sigmoid(x @ weights[:-1] + weights[-1])})

    return docs.mapInArrow(scale, "doc_id long, score double")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity score and verdict."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    scores = toxicity_scores(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return scores.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
