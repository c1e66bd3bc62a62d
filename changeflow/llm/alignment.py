"""Aligns the tokens that two tokenizers cut the same text into, and scores which tokens go together.

Both tokenizers start anew at a space after a visible character. A batch of texts is therefore cut into chunks there,
and each different chunk is encoded and aligned once. For the same reason chunks can be encoded in runs, which takes
fewer calls.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from changeflow.llm.blocks import FILE_BLOCKS, stored
from changeflow.llm.pieces import MARK
from changeflow.llm.words import Words, joined, owners, text_slices

BYTE_MODEL, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: White space beyond ASCII, by the bytes that it ends with.
WIDE_SPACES = {int.from_bytes(c.encode(), "big") for c in "\x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))}
#: Bytes of text that are aligned together. All links of a part are in memory at once, some hundred times its text.
PART_BYTES = 2 << 20
#: Chunks in a run, and runs that are encoded at once.
RUN, ENCODED = 16, 600
#: An id pair as one number: the first tokenizer's id above the second's.
PAIR = 1 << 32


class Models(NamedTuple):
    """The two tokenizers' files, which tasks get with the job."""

    byte_level: str
    piece: bytes


def read_models(byte_model: str, piece_model: str) -> Models:
    with open(byte_model, encoding="utf-8") as a, open(piece_model, "rb") as b:
        return Models(a.read(), b.read())


def default_models() -> Models:
    """The models in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return read_models(os.path.join(folder, BYTE_MODEL), os.path.join(folder, PIECE_MODEL))


def _after_white(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether white space, or nothing, lies before each place of ``at`` in UTF-8 text."""
    if not len(data):
        return np.ones(len(at), bool)
    before = [np.where(at >= k, data[np.maximum(at - k, 0)], 32).astype(np.int64) for k in (1, 2, 3)]
    two = before[1] << 8 | before[0]
    white = (before[0] == 32) | ((before[0] >= 9) & (before[0] <= 13)) | ((before[0] >= 28) & (before[0] <= 31))
    return white | np.isin(two, list(WIDE_SPACES)) | np.isin(before[2] << 16 | two, list(WIDE_SPACES))


def cut_chunks(texts: pa.Array) -> Words:
    """Each text with a space in front, as chunks that begin at a space after a visible character. An empty or null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    nothing, space = pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    texts = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(nothing, texts, space))
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    own = np.frombuffer(data or b"", np.uint8)[:ends[-1]]
    begins = own == 32
    at = np.flatnonzero(begins)
    begins[at[_after_white(own, at) | (at < ends[0])]] = False
    begins[ends[:-1][np.diff(ends) > 0]] = True
    starts = np.flatnonzero(begins)
    chunks = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, ends[-1]).astype(np.int64)), data)
    coded = chunks.dictionary_encode()
    return Words(np.searchsorted(starts, ends), np.asarray(coded.indices, np.int64), coded.dictionary)


class Aligned(NamedTuple):
    """For each chunk, the numbers of its tokens, groups and links and its groups in writing; then all links as id
    pairs, chunk after chunk. ``good`` is false where a tokenizer's tokens don't spell the chunk."""

    good: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: pa.Array
    links: np.ndarray


class Aligner:
    """Encodes chunks with both tokenizers and lays the tokens side by side by their bytes."""

    def __init__(self, models: Models):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.a = Tokenizer.from_str(models.byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=models.piece)
        # A byte-level vocabulary writes each byte as one printable character: itself, or the next free one from 256.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        signs = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        vocabulary = json.loads(models.byte_level)["model"]["vocab"]
        self.bytes_a = pa.array(self._by_id({i: bytes(signs[c] for c in t) for t, i in vocabulary.items() if all(c in signs for c in t)}), pa.large_binary())
        pieces = {i: self.b.id_to_piece(i) for i in range(self.b.get_piece_size())}
        self.bytes_b = pa.array(self._by_id({
            i: bytes([int(t[3:5], 16)]) if self.b.is_byte(i) else t.replace(MARK, " ").encode() for i, t in pieces.items()}), pa.large_binary())
        self.space = self.b.piece_to_id(MARK)

    @staticmethod
    def _by_id(spelled: dict[int, bytes]) -> list[bytes]:
        return [spelled.get(i, b"") for i in range(max(spelled) + 1)]

    def _encode_a(self, texts: list[str]) -> list[list[int]]:
        # Encodings are far larger than their ids, so only some are held at a time.
        return [e.ids for i in range(0, len(texts), ENCODED) for e in self.a.encode_batch_fast(texts[i:i + ENCODED], add_special_tokens=False)]

    def _encode_b(self, texts: list[str]) -> list[list[int]]:
        # SentencePiece adds the first space itself, but not to an empty text.
        return [p or [self.space] for p in self.b.encode([t[1:] for t in texts], num_threads=1)]

    @staticmethod
    def _tokens(encode: Callable[[list[str]], list[list[int]]], spelling: pa.Array, chunks: pa.Array, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all chunks that their tokens spell, where each chunk's begin, and which chunks these are.

        ``runs`` has the first chunk of each run. Where a run isn't spelled, its chunks are encoded one by one.
        """
        _, offsets, data = chunks.buffers()
        ends = np.frombuffer(offsets, np.int64)[:len(chunks) + 1]

        def spelled(ids: list[list[int]], starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            first = np.append(0, np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))))
            flat = np.fromiter(chain.from_iterable(ids), np.int64, first[-1])
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends[np.append(starts, len(chunks))]), data])
            return flat, first, np.asarray(pc.equal(joined(spelling.take(pa.array(flat)), first, ""), texts), bool)

        texts = pa.LargeStringArray.from_buffers(len(runs), pa.py_buffer(ends[np.append(runs, len(chunks))]), data)
        ids = encode(texts.to_pylist())
        flat, first, good = spelled(ids, runs)
        size = np.diff(runs, append=len(chunks))
        if not good.all():
            alone = np.flatnonzero(np.repeat(~good, size))
            own = dict(zip(runs.tolist(), ids)) | dict(zip(alone.tolist(), encode(chunks.take(pa.array(alone)).to_pylist())))
            starts = np.array(sorted(own))
            flat, first, good = spelled([own[i] for i in starts.tolist()], starts)
            size = np.diff(starts, append=len(chunks))
            flat = flat[np.repeat(good, np.diff(first))]
        good = np.repeat(good, size)
        token_ends = np.cumsum(np.asarray(pc.binary_length(spelling), np.int64)[flat])
        chunk_ends = np.cumsum(np.where(good, np.diff(ends), 0))
        return flat, np.append(0, np.searchsorted(token_ends, chunk_ends, side="right")), good

    def __call__(self, chunks: pa.Array) -> Aligned:
        n = len(chunks)
        _, offsets, data = chunks.buffers()
        starts = np.frombuffer(offsets, np.int64)[:n]
        # Only a text's last chunk can end with white space. The tokenizers don't start anew after it, so a run ends there.
        runs = np.flatnonzero(_after_white(np.frombuffer(data or b"", np.uint8), starts) | (np.arange(n) % RUN == 0))
        a, a_first, a_good = self._tokens(self._encode_a, self.bytes_a, chunks, runs)
        b, b_first, b_good = self._tokens(self._encode_b, self.bytes_b, chunks, runs)
        good = a_good & b_good
        a_chunk, b_chunk = owners(a_first), owners(b_first)
        a, a_chunk = a[good[a_chunk]], a_chunk[good[a_chunk]]
        b, b_chunk = b[good[b_chunk]], b_chunk[good[b_chunk]]
        a_ends, b_ends = (np.cumsum(np.asarray(pc.binary_length(s), np.int64)[ids]) for s, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        # Between two neighbouring ends, of either side, lies exactly one overlap of two tokens.
        in_a, in_b = np.zeros((2, a_ends[-1] + 1 if len(a) else 0), bool)
        in_a[a_ends] = in_b[b_ends] = True
        link = np.flatnonzero(in_a | in_b)
        in_a, in_b = in_a[link], in_b[link]
        a_of, b_of = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        both = in_a & in_b
        group_chunk = a_chunk[a_of[both]]

        def written(ids: np.ndarray, of: np.ndarray) -> pa.Array:
            return joined(pa.array(ids).cast(pa.large_string()), np.append(0, of[both] + 1), ",")

        each = pc.binary_join_element_wise(written(a, a_of), written(b, b_of), pa.scalar("|", pa.large_string()))
        counts = [np.bincount(c, minlength=n) for c in (a_chunk, b_chunk, group_chunk, a_chunk[a_of])]
        return Aligned(good, *counts, joined(each, np.append(0, np.cumsum(counts[2])), ";"), a[a_of] * PAIR + b[b_of])


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``first[i]`` to ``first[i] + size[i]`` for each i in turn."""
    ends = np.cumsum(size)
    return np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


# ---- one text at a time -----------------------------------------------------------------------

COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _text_columns(chunks: Words, found: Aligned) -> tuple[dict, np.ndarray]:
    """The columns that alignment adds to each text, and which texts have tokens."""
    bad = np.append(0, np.cumsum(~found.good[chunks.codes]))[chunks.first]
    good = (np.diff(bad) == 0) & (np.diff(chunks.first) > 0)
    columns = {c: np.where(good, np.diff(np.append(0, np.cumsum(getattr(found, c)[chunks.codes]))[chunks.first]), 0) for c in COUNTS}
    groups = joined(found.groups.take(pa.array(chunks.codes)), chunks.first, ";")
    return columns | {"groups": pc.if_else(pa.array(good), groups, pa.scalar("", groups.type))}, good


def align_texts(docs: DataFrame, models: Models) -> DataFrame:
    """``docs`` with the tokens of its ``text`` in both tokenizers, laid side by side.

    ``groups`` lists the shortest runs of tokens that cover the same bytes, such as ``5,7|9;8|2,4``: the first
    tokenizer's ids, then the second's. ``n_a`` and ``n_b`` count tokens, ``n_groups`` groups, and ``n_links`` pairs of
    tokens that share a byte. Both tokenizers see the text with a space in front.

    Texts that are null, empty or not spelled in full by both have no tokens: zeros and an empty ``groups``. Other
    columns stay, but for those of these names, which are replaced.
    """
    docs = docs.drop(*COUNTS, "groups")
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(sent.value)
        for part in text_slices(batches, size=PART_BYTES):
            chunks = cut_chunks(part.column("text"))
            added, _ = _text_columns(chunks, aligner(chunks.distinct))
            added["groups"] = added["groups"].cast(pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, added.values())], [*part.schema.names, *added])

    fields = [*(StructField(c, LongType()) for c in COUNTS), StructField("groups", StringType())]
    return docs.mapInArrow(align, StructType([*docs.schema, *fields]))


# ---- the whole corpus -------------------------------------------------------------------------

class Bitmaps(NamedTuple):
    """Which texts of a block hold each id pair, and how often.

    A pair's links are counted in binary: plane k has a bit for each text, set where the count has 2**k in it. Of each
    plane only the bytes that aren't zero are kept: ``pair[i]`` has byte ``bits[i]`` at ``place[i]`` of plane ``plane[i]``.
    """

    pair: np.ndarray
    plane: np.ndarray
    place: np.ndarray
    bits: np.ndarray


def to_bitmaps(pair: np.ndarray, text: np.ndarray, times: np.ndarray) -> Bitmaps:
    """Bitmaps of distinct (pair, text) with the number of ``times`` each is linked."""
    parts = []
    for plane in range(int(times.max(initial=0)).bit_length()):
        own = (times >> plane & 1).astype(bool)
        parts.append((pair[own], np.full(own.sum(), plane), text[own] >> 3, 1 << (text[own] & 7)))
    pair, plane, place, bits = (np.concatenate(c) for c in zip(*parts)) if parts else [np.empty(0, np.int64)] * 4
    order = np.lexsort((plane, place, pair))
    pair, plane, place, bits = (c[order] for c in (pair, plane, place, bits))
    new = np.flatnonzero(np.append(True, (np.diff(pair) != 0) | (np.diff(place) != 0) | (np.diff(plane) != 0))[:len(pair)])
    return Bitmaps(pair[new], plane[new], place[new], np.bitwise_or.reduceat(bits, new) if len(new) else bits)


def texts_with(maps: Bitmaps) -> np.ndarray:
    """In how many texts each pair is linked: the set bits of its planes, merged by OR."""
    new = np.flatnonzero(np.append(True, (np.diff(maps.pair) != 0) | (np.diff(maps.place) != 0))[:len(maps.pair)])
    merged = np.bitwise_or.reduceat(maps.bits, new) if len(new) else maps.bits
    return np.bincount(maps.pair[new], weights=np.bitwise_count(merged)).astype(np.int64)


def sum_scores(maps: Bitmaps, score: np.ndarray, texts: int) -> np.ndarray:
    """Each text's sum of its links' scores, where ``score`` has one for each pair."""
    total = np.zeros(texts + 8, np.int64)
    worth = score[maps.pair] << maps.plane
    for bit in range(8):
        own = (maps.bits >> bit & 1).astype(bool)
        np.add.at(total, (maps.place[own] << 3) + bit, worth[own])
    return total[:texts]


BLOCK_DDL = ("block long, docs array<struct<doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups:string>>, "
             "pairs array<struct<pair:long,texts:long>>, maps struct<pair:array<int>,plane:array<byte>,place:array<int>,bits:array<short>>")


def link_blocks(docs: DataFrame, models: Models) -> DataFrame:
    """Blocks of some megabytes of text: the alignment of each text, and an inverted index of id pairs with its bitmaps."""
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(sent.value)
        for part in text_slices(batches, size=PART_BYTES):
            chunks = cut_chunks(part.column("text"))
            found = aligner(chunks.distinct)
            added, good = _text_columns(chunks, found)
            text = owners(chunks.first)
            codes, text = chunks.codes[good[text]], text[good[text]]
            links = found.links[_ranges((np.cumsum(found.n_links) - found.n_links)[codes], found.n_links[codes])]
            pair, pairs = pd.factorize(links)
            held, each = pd.factorize(pair * part.num_rows + np.repeat(text, found.n_links[codes]))
            maps = to_bitmaps(*np.divmod(each, max(part.num_rows, 1)), np.bincount(held, minlength=len(each)))
            rows = pa.StructArray.from_arrays([part.column("doc_id"), *(pa.array(added[c]) for c in COUNTS), added["groups"].cast(pa.string())],
                                              ["doc_id", *COUNTS, "groups"])
            counted = pa.StructArray.from_arrays([pa.array(pairs, pa.int64()), pa.array(texts_with(maps), pa.int64())], ["pair", "texts"])
            kinds = zip(Bitmaps._fields, maps, (pa.int32(), pa.int8(), pa.int32(), pa.int16()))
            packed = {name: pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c, kind)) for name, c, kind in kinds}
            yield pa.RecordBatch.from_arrays(
                [pa.array([0]), *(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in (rows, counted)),
                 pa.StructArray.from_arrays(list(packed.values()), list(packed))], ["block", "docs", "pairs", "maps"])

    return docs.mapInArrow(index, BLOCK_DDL).withColumn("block", F.monotonically_increasing_id())


def pair_scores(blocks: DataFrame) -> DataFrame:
    """(pair, texts, best): how many texts link each id pair, and whether no other pair of its first id has more."""
    counts = blocks.select(F.explode("pairs").alias("p")).groupBy("p.pair").agg(F.sum("p.texts").alias("texts"))
    most = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("texts").alias("most"))
    return counts.join(most, F.shiftright("pair", 32) == F.col("a")).select("pair", "texts", (F.col("texts") == F.col("most")).alias("best"))


def score_links(blocks: DataFrame) -> DataFrame:
    """Each text of a stored table of ``link_blocks`` with ``count_sum``, the sum of its links' counts of texts, and ``n_best``, how many of its
    links are the most common for their first id."""
    asked = blocks.select(F.col("block").alias("asker"), F.posexplode("pairs").alias("at", "p")).select("asker", "at", "p.pair")
    scores = asked.join(pair_scores(blocks), "pair").select("asker", "at", "texts", "best")

    def add(own: pa.Table, said: pa.Table) -> pa.Table:
        docs = own["docs"].combine_chunks().flatten()
        maps = Bitmaps(*(np.asarray(own["maps"].combine_chunks().field(c).flatten(), np.int64) for c in Bitmaps._fields))
        out = dict(zip(docs.type.names, docs.flatten()))
        for name, column in (("n_best", "best"), ("count_sum", "texts")):
            score = np.zeros(said.num_rows, np.int64)
            score[said["at"].to_numpy()] = said[column].cast(pa.int64()).to_numpy()
            out[name] = sum_scores(maps, score, len(docs))
        return pa.table(out)

    names = [f.name for f in blocks.schema["docs"].dataType.elementType]
    kinds = ", ".join(f"{n} {'string' if n.startswith('groups') else 'long'}" for n in names)
    return (blocks.select("block", "docs", "maps").groupBy("block").cogroup(scores.groupBy("asker"))
            .applyInArrow(add, f"{kinds}, n_best long, count_sum long"))


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens in two tokenizers side by side, and how common its links are in all documents."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    blocks = link_blocks(docs, default_models())
    # The written groups are several times the text, so only their digest is stored.
    blocks = blocks.withColumn("docs", F.transform("docs", lambda d: F.struct(
        *(d[c].alias(c) for c in ("doc_id", *COUNTS)),
        F.when(d["groups"] != "", F.sha2(d["groups"], 256)).otherwise("").alias("groups_sha256"))))
    return score_links(stored(blocks, "token-links", FILE_BLOCKS)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
