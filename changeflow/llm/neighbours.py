"""Exact search for the vectors with the highest inner products, with an index of pivot distances."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.blocks import stored

TOP = 5
PIVOTS = 64
#: Vectors in a page of the index, and queries in a block: what one comparison holds in memory.
PAGE, QUERIES = 2048, 256
SCALE = 256
PAGES = "pivot int, low double, high double, ids array<long>, data binary"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, v): each component as floor(256 x); vectors with a null or non-finite one are left out.

    An id names one vector: of several under one id, the one that sorts last counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("v")).groupBy("vec_id").agg(F.max("v").alias("v"))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _far(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances between rows of ``x`` and pivots."""
    square = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def build_index(vectors: DataFrame, pivots: np.ndarray, reach: float) -> DataFrame:
    """Pages of vectors by nearest pivot and, within it, by distance from it.

    Vectors get one more component that brings all of them to the length ``reach``. The nearest
    vector to a query, whose own extra component is 0, then is the one with the highest inner product.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = _far(_longer(_matrix(batch.column("v")), reach), pivots)
                near = far.argmin(axis=1)
                yield pa.RecordBatch.from_pydict({
                    "pivot": near.astype(np.int32), "far": far[np.arange(len(far)), near],
                    "vec_id": batch.column("vec_id"), "v": batch.column("v")})

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot, far = np.asarray(batch.column("pivot")), np.asarray(batch.column("far"))
            cuts = [0, *(np.flatnonzero(np.diff(pivot)) + 1), len(pivot)]
            for start, end in zip(cuts, cuts[1:]):
                for at in range(start, end, PAGE):
                    part = slice(at, min(end, at + PAGE))
                    own = batch.slice(at, part.stop - at)
                    yield pa.RecordBatch.from_pylist([{
                        "pivot": int(pivot[at]), "low": far[part].min(), "high": far[part].max(),
                        "ids": own.column("vec_id").to_pylist(), "data": _matrix(own.column("v")).tobytes()}],
                        pa.schema([("pivot", pa.int32()), ("low", pa.float64()), ("high", pa.float64()),
                                   ("ids", pa.list_(pa.int64())), ("data", pa.binary())]))

    placed = vectors.mapInArrow(place, "pivot int, far double, vec_id long, v array<double>")
    order = ["pivot", "far", "vec_id"]
    return stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pages, PAGES), "vector-pages")


def _longer(x: np.ndarray, reach: float) -> np.ndarray:
    return np.column_stack([x, np.sqrt(np.maximum(reach**2 - (x * x).sum(1), 0))])


def _search(pairs: DataFrame, top: int) -> DataFrame:
    """The best ``top`` of each query in each page it meets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                asked, ids = np.array(row["queries"]), np.array(row["ids"])
                q = np.frombuffer(row["asked"]).reshape(len(asked), -1)
                scores = q @ np.frombuffer(row["data"]).reshape(len(ids), -1).T
                scores[asked[:, None] == ids] = -np.inf
                k = min(top, len(ids))
                edge = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
                i, j = np.nonzero((scores >= edge[:, None]) & (scores > -np.inf))
                order = np.lexsort((ids[j], -scores[i, j], i))
                i, j = i[order], j[order]
                rank = np.arange(len(i)) - np.searchsorted(i, i)
                i, j = i[rank < top], j[rank < top]
                yield pa.RecordBatch.from_pydict({"query_id": asked[i], "vec_id": ids[j], "score": scores[i, j].astype(np.int64)})

    return pairs.select("queries", "asked", "ids", "data").mapInArrow(compare, "query_id long, vec_id long, score long")


def _best(found: DataFrame, top: int) -> DataFrame:
    """(query_id, best): the ``top`` highest scores, ties to the smaller id."""
    pair = F.struct((-F.col("score")).alias("cost"), "vec_id")
    return found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_set(pair)), 1, top).alias("best"))


def highest_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``top`` highest inner products with other vectors.

    Both inputs have (vec_id, v), of one dimension and with each id once. An index holds all vectors by nearest pivot and
    distance from it. A query first searches the cell of its own nearest pivot; its ``top``-th best
    score there bounds how far a better vector can be. By the triangle inequality, such a vector's
    distance from any pivot differs from the query's by no more than that, so only the annuli in that range are read.

    Ties go to the smaller id; a query with fewer partners gets them all. Pivots are a bounded sample, which affects speed only.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors, "vectors")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    longest = vectors.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    reach = float(np.sqrt(longest)) + 1e-6
    pivots = _longer(np.vstack(sample["v"]), reach)
    pages = build_index(vectors, pivots, reach)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries of one home pivot together, with their distances from every pivot."""
        for batch in batches:
            for at in range(0, batch.num_rows, QUERIES):
                own = batch.slice(at, QUERIES)
                q = _matrix(own.column("v"))
                far = _far(np.column_stack([q, np.zeros(len(q))]), pivots)
                kth = np.asarray(own.column("least")) if "least" in own.schema.names else None
                if kth is None:
                    near = far.argmin(axis=1)
                    for home in np.unique(near).tolist():
                        mine = near == home
                        yield _asked(home, 0.0, np.inf, np.asarray(own.column("vec_id"))[mine], q[mine])
                else:
                    # A vector that scores at least the bound lies within this distance of the query.
                    room = np.sqrt(np.maximum(reach**2 + (q * q).sum(1) - 2 * kth, 0)) + 1e-3
                    for pivot in range(len(pivots)):
                        yield _asked(pivot, (far[:, pivot] - room).min(), (far[:, pivot] + room).max(),
                                     np.asarray(own.column("vec_id")), q)

    ddl = "pivot int, first double, last double, queries array<long>, asked binary"
    reaches = (F.col("low") <= F.col("last")) & (F.col("high") >= F.col("first"))

    def meet(asked: DataFrame) -> DataFrame:
        return _search(asked.mapInArrow(blocks, ddl).join(pages, "pivot").where(reaches), top)

    near = _best(meet(queries), top).select(
        F.col("query_id").alias("vec_id"),
        F.when(F.size("best") == top, -F.element_at("best", -1)["cost"]).cast("double").alias("least"))
    bounded = queries.join(near, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(-float("inf"))))
    return _best(meet(bounded), top).select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.cost")).alias("score"))


def _asked(pivot: int, first: float, last: float, ids: np.ndarray, q: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"pivot": pivot, "first": first, "last": last, "queries": ids.tolist(), "asked": q.tobytes()}],
        pa.schema([("pivot", pa.int32()), ("first", pa.float64()), ("last", pa.float64()),
                   ("queries", pa.list_(pa.int64())), ("asked", pa.binary())]))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best partners, among all vectors, of each vector whose id is divisible by 50."""
    vectors = whole_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    return highest_products(vectors, vectors.where("vec_id % 50 = 0"))
