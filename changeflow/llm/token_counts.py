"""How many tokens a unigram vocabulary cuts each text into, without building the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.pieces import Pieces, cut_texts, default_model, read_pieces
from changeflow.llm.words import text_slices

#: Chunks whose count a task remembers; at the bound it starts afresh.
REMEMBERED = 400_000
#: What SentencePiece adds to the lowest score for a character outside the vocabulary.
UNKNOWN = -10.0


class Counter:
    """Counts the pieces of the best path through a chunk of text.

    An automaton lists all pieces by where they end, the longest first. The best path to each place
    carries its score and its number of pieces. Like the tokenizer, it changes only for a higher
    score, so of equal paths the one whose last piece begins first stays.
    """

    def __init__(self, pieces: Pieces):
        self.found = ahocorasick.Automaton()
        for text, score in zip(pieces.text, pieces.score.tolist()):
            self.found.add_word(text, (len(text), score))
        self.found.make_automaton()
        self.unknown = float(pieces.score.min()) + UNKNOWN
        self.seen: dict[str, int] = {}

    def __call__(self, chunk: str) -> int:
        count = self.seen.get(chunk)
        if count is None:
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            count = self.seen[chunk] = self.count(chunk)
        return count

    def count(self, chunk: str) -> int:
        best, number, single = [0.0], [0], True
        for end, (length, score) in self.found.iter(chunk):
            while len(best) <= end + 1:
                if not single:
                    self.step(chunk, best, number)
                best.append(float("-inf"))
                number.append(0)
                single = False
            total = best[end + 1 - length] + score
            if total > best[-1]:
                best[-1] = total
                number[-1] = number[end + 1 - length] + 1
            single = length == 1
        while True:
            if not single:
                self.step(chunk, best, number)
            if len(best) > len(chunk):
                return number[-1]
            best.append(float("-inf"))
            number.append(0)
            single = False

    def step(self, chunk: str, best: list[float], number: list[int]) -> None:
        """Reach the last place by its last character alone, which becomes a piece per byte."""
        if best[-2] + self.unknown > best[-1]:
            best[-1] = best[-2] + self.unknown
            number[-1] = number[-2] + len(chunk[len(best) - 2].encode())


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_tokens): the length of each text in tokens of the model's vocabulary.

    The pieces' scores are taken as those of a unigram model, whose best path SentencePiece would
    choose. Scores add up exactly within each word, while SentencePiece's 32-bit sum over a whole text
    may round ties in very long ones. Null and empty texts have no token.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(model))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(pieces.value)
        for part in text_slices(batches):
            chunks = cut_texts(part.column("text"))
            each = np.fromiter(map(counter, chunks.distinct.to_pylist()), np.int64, len(chunks.distinct))
            total = np.concatenate([[0], np.cumsum(each[chunks.codes])])
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n_tokens": np.diff(total[chunks.first])})

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(count, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's length in tokens."""
    return count_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"), default_model())
