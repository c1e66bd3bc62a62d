"""Prepares a corpus for training: from raw documents to token ids, in five stages.

Each stage takes (spark, docs, base_dir) and works on all that the one before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.blocks import stored
from changeflow.llm.decontamination import without_benchmark
from changeflow.llm.encoding import encode_texts
from changeflow.llm.personal_data import redact
from changeflow.llm.pieces import default_model
from changeflow.llm.similar import similar_groups
from changeflow.llm.toxicity import THRESHOLD, toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    scores = toxicity_scores(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return docs.join(scores.where(F.col("score") >= THRESHOLD).select("doc_id").distinct(), "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    groups = similar_groups(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def drop_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    return without_benchmark(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The same documents with personal data replaced by its kind."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The same documents with their token ids."""
    return encode_texts(docs, default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read back for the next."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, base_dir)
