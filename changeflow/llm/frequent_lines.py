"""Removes lines that many documents share, such as menus, licences and cookie notices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from changeflow.llm.blocks import stored
from changeflow.llm.words import hash_strings, joined, mix, owners, text_slices

#: Distinct lines that one shard of the index is made for.
SHARD_LINES = 500_000
MIN_DOCUMENTS = 10
WHITE = " \t\n\v\f\r"


def split_lines(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Where each text's lines begin, all lines, and each one's key: 0 for a blank line, else a hash of the line
    without white space at its ends and with ASCII letters in lower case. A null text is one empty line."""
    lists = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    first = np.asarray(lists.offsets, np.int64)
    lines = lists.flatten()
    coded = pc.ascii_lower(pc.ascii_trim(lines, characters=WHITE)).dictionary_encode()
    names = hash_strings(coded.dictionary)
    names[np.asarray(pc.equal(coded.dictionary, ""), bool)] = 0
    return first - first[0], lines, names[np.asarray(coded.indices, np.int64)]


# ---- the index: a minimal perfect hash and two arrays in each shard ---------------------------

def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> list[bytes]:
    """Bits that number distinct ``keys`` from 0 without a gap, in about three bits a key.

    Each level has two bits a key. A key that alone falls on a bit sets it; the others go on to the next level.
    """
    levels = []
    while len(keys):
        size = -(-len(keys) // 4) * 8
        slot = _slots(keys, len(levels), size)
        alone = np.bincount(slot, minlength=size) == 1
        levels.append(np.packbits(alone).tobytes())
        keys = keys[~alone[slot]]
    return levels


def positions(levels: list[bytes], keys: np.ndarray) -> np.ndarray:
    """The number of each key. A key that was not indexed gets -1 or another key's number."""
    out, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        own = np.unpackbits(np.frombuffer(bits, np.uint8))
        rank = np.cumsum(own, dtype=np.int64)
        slot = _slots(keys[left], level, len(own))
        found = own[slot] == 1
        out[left[found]] = before + rank[slot[found]] - 1
        left, before = left[~found], before + rank[-1]
    return out


INDEX_DDL = "shard long, levels array<binary>, prints array<int>, counts array<int>"


def index_shard(table: pa.Table) -> pa.Table:
    """One shard's index from (shard, line, n): a fingerprint and the number of documents at each line's position."""
    keys, group = np.unique(table["line"].to_numpy().view(np.uint64), return_inverse=True)
    n = np.bincount(group, weights=table["n"].to_numpy()).clip(max=2**31 - 1)
    levels = perfect_hash(keys)
    at = positions(levels, keys)
    prints, counts = np.empty(len(keys), np.int32), np.empty(len(keys), np.int32)
    prints[at] = fingerprints(keys)
    counts[at] = n
    return pa.Table.from_pydict(
        {"shard": table["shard"][:1], "levels": [levels], "prints": [prints], "counts": [counts]},
        pa.schema([("shard", pa.int64()), ("levels", pa.list_(pa.binary())), ("prints", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint32).view(np.int32)


def documents_with(index: dict, keys: np.ndarray) -> np.ndarray:
    """In how many documents each line occurs, by one look into a shard's arrays; 0 for a line that is not there."""
    at = positions(index["levels"], keys)
    prints, counts = (np.asarray(index[c], np.int32) for c in ("prints", "counts"))
    return np.where((at >= 0) & (prints[at] == fingerprints(keys)), counts[at], 0)


# ---- the operator -----------------------------------------------------------------------------

def line_requests(docs: DataFrame) -> DataFrame:
    """(line, rows): the hash of each line of (row, text), once for every few megabytes of text, with the rows that hold it."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            first, _, keys = split_lines(part.column("text"))
            text = owners(first)[keys != 0]
            keys = keys[keys != 0]
            order = np.lexsort((text, keys))
            keys, text = keys[order], text[order]
            new_key = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
            new = new_key | np.append(True, text[1:] != text[:-1])[:len(keys)]
            at = np.flatnonzero(new_key[new])
            rows = part.column("row").take(pa.array(text[new]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[new_key].view(np.int64)), pa.ListArray.from_arrays(pa.array(np.append(at, len(rows)), pa.int32()), rows)],
                ["line", "rows"])

    return docs.mapInArrow(gather, "line long, rows array<long>")


def index_lines(requests: DataFrame, shards: int) -> DataFrame:
    """The index of all lines, a row for each shard. It can be stored, and other documents looked up in it."""
    return (requests.select(line_shard(shards), "line", F.size("rows").cast("long").alias("n"))
            .groupBy("shard").applyInArrow(index_shard, INDEX_DDL))


def line_shard(shards: int) -> Column:
    return F.pmod(F.shiftright("line", 20), F.lit(shards)).cast("long").alias("shard")


def frequent_in(requests: DataFrame, index: DataFrame, shards: int, least: int) -> DataFrame:
    """(row, lines): the lines of each row that at least ``least`` documents have."""

    def look_up(asked: pa.Table, shard: pa.Table) -> pa.Table:
        asked = asked.combine_chunks()
        n = documents_with(shard.to_pylist()[0], asked["line"].to_numpy().view(np.uint64))
        hits = asked.filter(pa.array(n >= least))
        lists = hits["rows"].combine_chunks()
        return pa.table({"row": lists.flatten(), "line": hits["line"].take(pc.list_parent_indices(lists))})

    hits = (requests.select(line_shard(shards), "line", "rows").groupBy("shard")
            .cogroup(index.groupBy("shard")).applyInArrow(look_up, "row long, line long"))
    return hits.groupBy("row").agg(F.collect_list("line").alias("lines"))


def without_lines(docs: DataFrame, lines: str) -> DataFrame:
    """``docs`` without the lines whose keys are in column ``lines``, and with ``n_lines`` and ``n_dropped``."""
    added = [StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    schema = StructType([f for f in docs.schema if f.name != lines] + added)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            first, texts, keys = split_lines(part.column("text"))
            # A line that is frequent is so in every document, so one set serves all texts of the batch.
            drop = np.isin(keys, np.asarray(part.column(lines).flatten(), np.int64).view(np.uint64))
            kept = np.append(0, np.cumsum(~drop))[first]
            left = joined(texts.filter(pa.array(~drop)), kept, "\n")
            columns = {c: part.column(c) for c in part.schema.names if c != lines}
            # A null text stays null.
            columns["text"] = pc.if_else(part.column("text").is_valid(), left.cast(pa.string()), None)
            columns |= {"n_lines": pa.array(np.diff(first)), "n_dropped": pa.array(np.diff(first) - np.diff(kept))}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.mapInArrow(rewrite, schema)


def drop_frequent_lines(docs: DataFrame, least: int = MIN_DOCUMENTS, shard_lines: int = SHARD_LINES) -> DataFrame:
    """``docs`` without the lines that at least ``least`` of them have; with ``n_lines`` before and ``n_dropped``.

    Lines are compared without white space at their ends and without regard to the case of ASCII letters; blank lines
    always stay. Only hashes of lines travel: each goes to the shard of the index that knows it, once for every few
    megabytes of text, so a line that all documents have costs no more than others.

    Every row is a document, repeated ones and those without an id too. A null text is one empty line and stays
    null. Other columns stay, but for those named ``n_lines`` and ``n_dropped``, which are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped").withColumn("text", F.col("text").cast("string"))
    row, lines = (next(n for n in (name + "_" * i for i in range(len(docs.columns) + 1)) if n not in docs.columns)
                  for name in ("row_key", "frequent"))
    # Rows that share this key get each other's frequent lines, which changes nothing.
    key = F.xxhash64(*[c for c in ("doc_id", "text") if c in docs.columns])
    requests = stored(line_requests(docs.select(key.alias("row"), "text")), "document-lines")
    shards = requests.count() // shard_lines + 1
    hits = frequent_in(requests, index_lines(requests, shards), shards, least)
    found = hits.select(F.col("row").alias(row), F.col("lines").alias(lines))
    return without_lines(docs.withColumn(row, key).join(found, row, "left").drop(row), lines)


def documents_without_frequent_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's number of lines, how many of them ten or more documents share, and a digest of the rest."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return drop_frequent_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
