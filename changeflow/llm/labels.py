"""Which labelled rows a text classifier learns from, and how its score is set to probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(doc_id: Column | str) -> Column:
    """A stable fold of 0 to 4 for each document id; fold 0 is held out of all learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % FOLDS, F.lit(0))


def learning_rows(labels: DataFrame, column: str, most: int) -> DataFrame:
    """(doc_id, label, fold) outside fold 0, at most ``most`` rows, the same ones on every run.

    The bound makes the result safe to broadcast. An id that is labelled twice counts once, with its higher label.
    """
    rows = labels.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
    rows = rows.groupBy("doc_id").agg(F.max(column).alias("label")).withColumn("fold", fold("doc_id"))
    return rows.where("fold > 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        grad = x.T @ (p - y) / max(len(y), 1) + ridge * w
        hess = (x * (p * (1 - p))[:, None]).T @ x / max(len(y), 1) + ridge * np.eye(len(w))
        w = w - np.linalg.solve(hess, grad)
    return w
