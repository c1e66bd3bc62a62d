"""Exact questions about every n-gram of a corpus, asked block by block.

A row per n-gram would make the shuffle many times the corpus. Here documents are packed into
blocks of a few megabytes. A block sends each of its distinct 64-bit keys once, sorted and
compressed, to the bucket that owns the key's range; the bucket combines what all blocks say about
a key and answers each block in one byte per key. A key in every document costs one entry per
block, so frequent keys do not gather in a task. Buckets grow in number with the corpus.

Keys are 64-bit hashes: among ten billion different n-grams about three pairs share one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.words import text_slices
from changeflow.session import new_work_dir

BLOCK_BYTES, BUCKET_BYTES = 5 << 20, 12 << 20
#: Keys that a bucket groups at once.
RANGE_KEYS = 1 << 18
#: Blocks in a file. Spark decodes up to some thousand rows of a file at once, which would be all of its blocks.
FILE_BLOCKS = 8
PIECES = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("n", pa.int64()),
                    ("keys", pa.binary()), ("vals", pa.binary())])
PIECES_DDL = "bucket long, block long, n long, keys binary, vals binary"
ANSWERS = pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("n", pa.int64()), ("answers", pa.binary())])
ANSWERS_DDL = "block long, bucket long, n long, answers binary"


def stored(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back: lineage ends there.

    ``file_rows`` limits the rows of each file, for rows of some megabytes; 0 sets no limit.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def squeeze(values: np.ndarray) -> bytes:
    """Integers with their bytes in planes, so that the planes of high bytes compress well."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(np.ascontiguousarray(planes).tobytes(), codec="zstd", asbytes=True)


def unsqueeze(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def pack_blocks(docs: DataFrame, name: str) -> DataFrame:
    """Write (block, size, payload): the docs' columns in compressed blocks of some megabytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for part in text_slices(batches, size=BLOCK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(part)
            yield pa.RecordBatch.from_pydict(
                {"block": [block], "size": [part.get_total_buffer_size() if part.num_rows < 2 else part.nbytes],
                 "payload": [sink.getvalue().to_pybytes()]})
            block += 1

    return stored(docs.mapInArrow(pack, "block long, size long, payload binary"), name, FILE_BLOCKS)


def unpack(payload: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload).read_next_batch()


def bucket_count(blocks: DataFrame) -> int:
    total = blocks.agg(F.sum("size")).first()[0] or 0
    return max(64, total // BUCKET_BYTES)


def cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's range begins in the sorted ``keys``, and the end."""
    bounds = np.arange(1, buckets, dtype=np.uint64) * np.uint64(2**64 // buckets)
    return np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])


def to_pieces(block: int, keys: np.ndarray, vals: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket for a block's sorted, distinct keys and a value for each."""
    rows = []
    at = cuts(keys, buckets)
    for bucket in np.flatnonzero(np.diff(at)).tolist():
        own = keys[at[bucket]:at[bucket + 1]]
        rows.append({"bucket": bucket, "block": block, "n": len(own),
                     "keys": squeeze(np.diff(own, prepend=np.uint64(0))),
                     "vals": squeeze(vals[at[bucket]:at[bucket + 1]])})
    return pa.RecordBatch.from_pylist(rows, schema=PIECES)


def combine(table: pa.Table, answer: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: type) -> pa.Table:
    """The answers to all blocks that ask one bucket."""
    ends = np.cumsum(table["n"].to_numpy())
    spans = list(zip([0, *ends[:-1].tolist()], ends.tolist()))
    keys, vals, said = np.empty(ends[-1], np.uint64), np.empty(ends[-1], kind), np.empty(ends[-1], np.uint8)
    for (start, end), packed, own in zip(spans, table["keys"], table["vals"]):
        np.cumsum(unsqueeze(packed.as_buffer(), end - start, np.uint64), out=keys[start:end])
        vals[start:end] = unsqueeze(own.as_buffer(), end - start, kind)
    # Grouping takes many times the memory of the keys, so it is done for one range of keys after the other.
    least, ranges = int(keys.min()), len(keys) // RANGE_KEYS + 1
    width = (int(keys.max()) - least) // ranges + 1
    bounds = np.array([least + i * width for i in range(1, ranges)], np.uint64)
    at = [np.array([start, *(start + np.searchsorted(keys[start:end], bounds)), end]) for start, end in spans]
    for i in range(ranges):
        parts = [slice(a[i], a[i + 1]) for a in at]
        _, group = np.unique(np.concatenate([keys[part] for part in parts]), return_inverse=True)
        if not len(group):
            continue
        answers, done = answer(group, np.concatenate([vals[part] for part in parts])).astype(np.uint8), 0
        for part in parts:
            said[part] = answers[done:done + part.stop - part.start]
            done += part.stop - part.start
    answers = pa.array([squeeze(said[start:end]) for start, end in spans], pa.binary())
    return pa.table([table["block"], table["bucket"], table["n"], answers], schema=ANSWERS)


def ask(pieces: DataFrame, answer: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: type) -> DataFrame:
    """Answer each block: ``answer(group, vals)`` gets, for every entry of a bucket, the number of
    its key and its value, and returns a byte for each entry."""
    return pieces.groupBy("bucket").applyInArrow(lambda table: combine(table, answer, kind), ANSWERS_DDL)


def answers_of(table: pa.Table) -> np.ndarray:
    """A block's answers in the order of its sorted keys."""
    rows = sorted(table.to_pylist(), key=lambda r: r["bucket"])
    return np.concatenate([np.empty(0, np.uint8), *(unsqueeze(r["answers"], r["n"], np.uint8) for r in rows)])


def distinct_keys(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct keys, each one's smallest document id, and the index of every entry's key."""
    if not len(keys):
        return keys, docs, np.empty(0, np.int64)
    order = np.argsort(keys)
    new = np.concatenate([[True], np.diff(keys[order]) != 0])
    at = np.flatnonzero(new)
    index = np.empty(len(keys), np.int64)
    index[order] = np.cumsum(new) - 1
    return keys[order][at], np.minimum.reduceat(docs[order], at), index


def with_answers(blocks: DataFrame, answers: DataFrame, apply: Callable[..., pa.Table], ddl: str) -> DataFrame:
    """``apply(block, docs, answers)`` for each block with the answers to its keys."""

    def both(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        return apply(row["block"], unpack(row["payload"]), right)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(both, ddl)


def empty_result(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)
