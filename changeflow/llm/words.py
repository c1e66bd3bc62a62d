"""Words of a batch of texts as numpy arrays, for operators that run in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 8 << 20


class Words(NamedTuple):
    """``codes[first[i]:first[i + 1]]`` are text ``i``'s words, as indexes into ``distinct``."""

    first: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array) -> Words:
    """The maximal runs of characters other than ASCII white space; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    flat = lists.flatten()
    ends = np.asarray(lists.offsets, dtype=np.int64) - lists.offsets[0].as_py()
    full = np.asarray(pc.not_equal(flat, "").cast(pa.uint8())).astype(bool)
    kept = np.concatenate([[0], np.cumsum(full)])
    coded = pc.filter(flat, pa.array(full)).dictionary_encode()
    return Words(kept[ends], np.asarray(coded.indices, dtype=np.int64), coded.dictionary)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so memory follows the longest text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        length = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        part = np.cumsum(length) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that their bits can serve as independent hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_strings(values: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(v) for v in values.cast(pa.large_binary()).to_pylist()),
                       dtype=np.uint64, count=len(values))


def owners(first: np.ndarray) -> np.ndarray:
    """For each word, the index of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``size`` consecutive words inside one text."""
    n = len(words.codes)
    if n < size:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    names = hash_strings(words.distinct)[words.codes]
    total = np.zeros(n - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + names[i:n - size + 1 + i]
    room = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(n)
    starts = np.flatnonzero(room[:n - size + 1] >= size)
    return starts, mix(total[starts])


def joined(values: pa.Array, first: np.ndarray, sign: str) -> pa.Array:
    """``values[first[i]:first[i + 1]]`` joined by ``sign``, for each i. Takes large strings or large binaries."""
    lists = pa.LargeListArray.from_arrays(pa.array(first, pa.int64()), values)
    return pc.binary_join(lists, pa.scalar(sign.encode(), pa.large_binary()).cast(values.type))
