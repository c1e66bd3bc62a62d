"""Text quality from trusted good documents and unlabelled text: positive-unlabelled learning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.labels import fold, learning_rows, sigmoid
from changeflow.llm.words import owners, split_words, text_slices

#: Trusted positives, and unlabelled documents, that the classifier is fitted on, at most.
POSITIVES = UNLABELLED = 20_000
THRESHOLD = 0.3
#: Byte classes whose shares describe a text: letters, capitals, digits, white space, sentence marks, other marks.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\n", ".,;:'\"?()-", "!#$%&*+/<=>@[\\]^_`{|}~"]
CLASS = np.zeros(256, np.uint8)
for _i, _chars in enumerate(KINDS, 1):
    CLASS[list(_chars.encode())] = _i


def text_features(texts: pa.Array) -> np.ndarray:
    """Shares of character classes, word lengths and repetition; a row per text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    kinds = CLASS[np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]] if data else np.zeros(0, np.uint8)
    size = np.maximum(np.diff(ends), 1)
    shares = []
    for k in range(1, len(KINDS) + 1):
        seen = np.concatenate([[0], np.cumsum(kinds == k)])[ends - ends[0]]
        shares.append(np.diff(seen) / size)
    words = split_words(texts)
    text, n = owners(words.first), np.diff(words.first)
    new = np.ones(len(text), bool)
    pair = np.sort(text << 32 | words.codes)
    new[1:] = np.diff(pair) != 0
    distinct = np.bincount(pair[new] >> 32, minlength=len(n)) / np.maximum(n, 1)
    same = np.zeros(len(text))
    same[1:] = (np.diff(words.codes) == 0) & (np.diff(text) == 0)
    again = np.bincount(text, weights=same, minlength=len(n)) / np.maximum(n, 1)
    length = np.log1p(n)
    found = np.column_stack([*shares, size / np.maximum(n, 1) / 10, distinct, distinct * length / 5, again, length / 5])
    return np.column_stack([found, np.sqrt(np.abs(found[:, [1, 2, 5, 9]])), found[:, 5] > 0.02])


def nn_pu_fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 300,
              rate: float = 0.05, ridge: float = 1e-2, hidden: int = 8) -> list[np.ndarray]:
    """Minimise the non-negative unbiased risk of a small network, with logistic loss.

    The risk is ``prior * E_p[loss(+)] + max(0, E_u[loss(-)] - prior * E_p[loss(-)])``. While the
    second part, the estimated risk on negatives, is below zero, steps go uphill on it: the
    network then fits the sample rather than the classes.
    """
    rng = np.random.default_rng(0)
    x = np.vstack([positive, unlabelled])
    p = len(positive)
    weights = [rng.normal(0, x.shape[1]**-0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.1, hidden), np.zeros(1)]
    slope, power = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        inner = np.tanh(x @ weights[0] + weights[1])
        z = inner @ weights[2] + weights[3]
        loss, up = np.logaddexp(0, z), sigmoid(z)
        negative = loss[p:].mean() - prior * loss[:p].mean()
        out = np.concatenate([-prior * up[:p] / p, up[p:] / len(unlabelled)])
        if negative < 0:
            out = -out
        else:
            out[:p] += prior * (up[:p] - 1) / p
        back = out[:, None] * weights[2] * (1 - inner**2)
        grads = [x.T @ back + ridge * weights[0], back.sum(0), inner.T @ out + ridge * weights[2], out.sum(keepdims=True)]
        for w, g, m, v in zip(weights, grads, slope, power):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return weights


def network(weights: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    return sigmoid(np.tanh(x @ weights[0] + weights[1]) @ weights[2] + weights[3])


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives in unlabelled data, from scores that rank positives higher.

    Above a good threshold nearly all unlabelled rows are positive, so the ratio of the two shares
    of rows above it comes close to the prior from above; the smallest ratio counts, with a margin for chance.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.95, 96))
    above_p = 1 - np.searchsorted(np.sort(positive), cuts) / len(positive)
    above_u = 1 - np.searchsorted(np.sort(unlabelled), cuts) / len(unlabelled)
    margin = np.sqrt(np.log(20) / 2) * (len(positive)**-0.5 + len(unlabelled)**-0.5)
    best = np.argmin((above_u + margin) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.01, 0.99))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score): how likely each document is good text, from 0 to 1.

    Learns from documents labelled ``quality`` 1 and from unlabelled text, never from labels of 0
    and never from fold 0. A first network tells positives from unlabelled text; its scores give
    the class prior, and the second network minimises the risk under that prior.

    Null and empty texts are scored like any other, by their lack of words. Without any positive every score is 0.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    good = learning_rows(labels.where("quality = 1"), "quality", POSITIVES)
    any_ = docs.where(fold("doc_id") > 0).select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(UNLABELLED)
    chosen = good.select("doc_id", F.lit(1).alias("positive")).union(any_.select("doc_id", F.lit(0)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_pydict({"positive": part.column("positive"), "x": list(text_features(part.column("text")))})

    rows = docs.join(F.broadcast(chosen), "doc_id").select("positive", "text").mapInArrow(
        describe, "positive int, x array<double>").toPandas()
    if rows["positive"].nunique() < 2:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    x, y = np.vstack(rows["x"]), rows["positive"].values
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-6

    def standard(x: np.ndarray) -> np.ndarray:
        return np.clip((x - centre) / spread, -8, 8)

    x = standard(x)
    first = nn_pu_fit(x[y == 1], x[y == 0], 0.5)
    prior = class_prior(network(first, x[y == 1]), network(first, x[y == 0]))
    weights = nn_pu_fit(x[y == 1], x[y == 0], prior)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = network(weights, standard(text_features(part.column("text"))))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": found})

    return docs.mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score and verdict."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    scores = quality_scores(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return scores.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
