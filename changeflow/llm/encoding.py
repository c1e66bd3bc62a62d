"""SentencePiece token ids of texts, and back, with a suffix array over each batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from changeflow.llm.pieces import Pieces, cut_texts, default_model, read_pieces
from changeflow.llm.words import text_slices

#: Bytes of text that are encoded together, and of its different chunks whose pieces are looked up together. The lookup
#: takes some hundred times its chunks in memory.
PART_BYTES, INDEXED = 4 << 20, 1 << 18
NONE = np.iinfo(np.int32).max


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``first[i]`` to ``first[i] + size[i]`` for each i in turn."""
    ends = np.cumsum(size)
    return np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


class Encoder:
    """Encodes chunks of text as a BPE model does: merge the best-scored neighbours first."""

    def __init__(self, pieces: Pieces):
        text = np.array([t.encode() for t in pieces.text])
        order = np.argsort(text)
        self.pieces, self.text, self.width = pieces, text[order], text.itemsize
        self.length = np.char.str_len(self.text)
        self.ids = pieces.ids[order].astype(np.int32)
        best, self.rank = np.unique(-pieces.score[order], return_inverse=True)
        self.shared = np.bincount(self.rank, minlength=len(best)) > 1

    def edges(self, data: np.ndarray) -> np.ndarray:
        """``[length, position]``: which piece (from 1) of that length occurs there, else 0.

        Sorts all suffixes of the text by their first bytes. The occurrences of a piece then are one range, whose
        ends a binary search finds; each is filed under its position.
        """
        padded = np.concatenate([data, np.zeros(self.width + 8, np.uint8)])
        keys = [np.ndarray(len(data), ">u8", padded, at, (1,)).astype(np.uint64) for at in range(0, self.width, 8)]
        order = np.lexsort(keys[::-1])
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, self.width)[order].view(f"S{self.width}").ravel()
        low = np.searchsorted(suffixes, self.text)
        last = np.array([t + b"\xff" * (self.width - len(t)) for t in self.text.tolist()])
        count = np.searchsorted(suffixes, last, side="right") - low
        found = np.zeros((self.width + 1, len(data) + 1), np.uint16)
        found[np.repeat(self.length, count), order[_ranges(low, count)]] = np.repeat(np.arange(1, len(low) + 1), count)
        return found

    def encode(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of chunks that lie in ``data`` between ``ends``, and how many each has."""
        found = self.edges(data)
        start = np.flatnonzero((data & 0xC0) != 0x80)
        chunk = np.searchsorted(ends, start, side="right") - 1
        rank = np.append(NONE, self.rank)
        done = []
        while len(start):
            # The place after each symbol's right neighbour, if both are in one chunk.
            after = np.append(start, [ends[-1]] * 2)[2:]
            same = np.append(chunk[1:] == chunk[:-1], False)
            after = np.minimum(after, ends[chunk + 1])
            length = np.where(same & (after - start <= self.width), after - start, 0)
            pair = rank[found[length, start]]
            pair[length == 0] = NONE
            at = np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1]))
            size = np.diff(at, append=len(start))
            best = np.minimum.reduceat(pair, at)
            open_ = np.repeat(best < NONE, size)
            done.append((start[~open_], chunk[~open_]))
            merge = (pair == np.repeat(best, size)) & open_
            # Of overlapping equal pairs, the first, third and so on merge; where other pieces
            # share the score, the first pair alone does, as its merger may come before the others.
            index = np.arange(len(start))
            run = np.maximum.accumulate(np.where(merge & ~np.append(False, merge[:-1] & same[:-1]), index, 0))
            merge &= (index - run) % 2 == 0
            alone = np.append(self.shared, False)[np.minimum(pair, len(self.shared))] & merge
            if alone.any():
                leading = np.flatnonzero(alone)[np.unique(chunk[alone], return_index=True)[1]]
                merge &= ~alone
                merge[leading] = True
            keep = open_ & ~np.append(False, merge[:-1])
            start, chunk = start[keep], chunk[keep]
        start, chunk = (np.concatenate(x) for x in zip(*done)) if done else (start, chunk)
        order = np.argsort(start)
        start, chunk = start[order], chunk[order]
        length = np.diff(start, append=ends[-1])
        piece = found[np.minimum(length, self.width), start].astype(np.int64)
        piece[length > self.width] = 0
        size = np.where(piece > 0, 1, length)
        ids = np.repeat(np.append(0, self.ids)[piece], size)
        raw = np.repeat(piece == 0, size)
        ids[raw] = self.pieces.bytes_[data[_ranges(start, size)[raw]]]
        return ids.astype(np.int32), np.bincount(chunk, weights=size, minlength=len(ends) - 1).astype(np.int64)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        chunks = cut_texts(texts)
        _, offsets, data = chunks.distinct.buffers()
        ends = np.frombuffer(offsets, np.int64)[:len(chunks.distinct) + 1]
        ids, sizes = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        if len(chunks.distinct):
            part = ends[:-1] // INDEXED
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
            data = np.frombuffer(data, np.uint8)
            for a, b in zip(cuts, cuts[1:]):
                own = self.encode(data[ends[a]:ends[b]], ends[a:b + 1] - ends[a])
                ids.append(own[0])
                sizes.append(own[1])
        ids, size = np.concatenate(ids), np.concatenate(sizes)
        first = np.cumsum(size) - size
        total = np.concatenate([[0], np.cumsum(size[chunks.codes])])
        return pa.ListArray.from_arrays(pa.array(total[chunks.first], pa.int32()),
                                        pa.array(ids[_ranges(first[chunks.codes], size[chunks.codes])]))


class Decoder:
    """Joins the texts of token ids, bytes included, and drops the space that encoding put in front."""

    def __init__(self, pieces: Pieces):
        known = dict(zip(pieces.ids.tolist(), (t.encode() for t in pieces.text)))
        known |= {int(i): bytes([b]) for b, i in enumerate(pieces.bytes_)}
        self.text = pa.array([known.get(i, b"") for i in range(max(known) + 1)], pa.binary())

    def __call__(self, tokens: pa.ListArray) -> pa.Array:
        parts = pa.ListArray.from_arrays(tokens.offsets, self.text.take(tokens.values))
        return pc.utf8_slice_codeunits(pc.binary_join(parts, b"").cast(pa.string()), 1)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``token_ids``: its ``text`` in tokens of a SentencePiece BPE model.

    Other columns stay, but for one of that name, which is replaced. Ids equal SentencePiece's own.
    Null and empty texts have no token. Repeated words of a batch are encoded once.
    """
    docs = docs.drop("token_ids")
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pieces.value)
        for part in text_slices(batches, size=PART_BYTES):
            yield pa.RecordBatch.from_arrays([*part.columns, encoder(part.column("text"))], [*part.schema.names, "token_ids"])

    return docs.mapInArrow(encode, StructType([*docs.schema, StructField("token_ids", ArrayType(IntegerType()))]))


def decode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``decoded``: the text of its ``token_ids``. A space sign U+2581 comes back as a space."""
    docs = docs.drop("decoded")
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(model))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(pieces.value)
        for batch in batches:
            tokens = pc.fill_null(batch.column("token_ids"), [])
            yield pa.RecordBatch.from_arrays([*batch.columns, decoder(tokens)], [*batch.schema.names, "decoded"])

    return docs.mapInArrow(decode, StructType([*docs.schema, StructField("decoded", StringType())]))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token ids, and whether they decode to its text."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    tokens = decode_texts(encode_texts(docs, default_model()), default_model())
    return tokens.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"),
                         (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
