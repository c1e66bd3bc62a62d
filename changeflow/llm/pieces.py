"""The vocabulary of a SentencePiece model, and texts cut where no piece can span."""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from changeflow.llm.words import Words

MARK = "▁"  # SentencePiece's sign for a space
MODEL = "piece_bpe_32k.model"


class Pieces(NamedTuple):
    """``text[i]`` has piece ``ids[i]`` with plain spaces; ``bytes_[b]`` is the piece of byte ``b``."""

    text: list[str]
    ids: np.ndarray
    score: np.ndarray
    bytes_: np.ndarray


def default_model() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def read_pieces(model: str) -> Pieces:
    """Read a model with byte fallback; control signs and the bytes' own pieces match no text."""
    own = sentencepiece.SentencePieceProcessor(model_file=model)
    ids = [i for i in range(own.get_piece_size())
           if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i) or own.is_unused(i))]
    return Pieces([own.id_to_piece(i).replace(MARK, " ") for i in ids], np.array(ids),
                  np.array([own.get_score(i) for i in ids]),
                  np.array([own.piece_to_id(f"<0x{b:02X}>") for b in range(256)]))


def cut_texts(texts: pa.Array) -> Words:
    """Each text as chunks of some spaces and what follows them, as every piece has its spaces in front.

    A text gets a space in front, as SentencePiece adds one; an empty or null text has no chunk.
    """
    texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), MARK, " ")
    nothing, space = pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    texts = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(nothing, texts, space))
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    space = np.zeros(ends[-1] + 1, bool)
    if ends[-1]:
        space[:-1] = np.frombuffer(data, np.uint8)[:ends[-1]] == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[ends[:-1][np.diff(ends) > 0]] = True
    begins[:ends[0]] = begins[ends[-1]:] = False
    starts = np.flatnonzero(begins)
    chunks = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, ends[-1]).astype(np.int64)), data)
    coded = chunks.dictionary_encode()
    return Words(np.searchsorted(starts, ends), np.asarray(coded.indices, np.int64), coded.dictionary)
