import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changeflow.llm.alignment import BYTE_MODEL, PIECE_MODEL, Aligner, align_texts, cut_chunks, default_models, link_blocks, score_links
from changeflow.llm.blocks import stored


ODD = ["", None, "a", " ", "  two  spaces ", "line\n  next\t\ttab \n\n end\n", "with   wide　 spaces  here  x", "▁ mark", "a▁b",
       "<|endoftext|> <s> </s> <unk> plain", "naïve Straße 猫が好き \U0001F600\U0001F469‍\U0001F467 ok", "nul \x00 byte \x1c x", "it's we'll 'tis 12345.678e9",
       "x" * 3000, "под словом р р рр  р", "tail   "]


def made_up():
    pick = random.Random(5)
    words = ["the", "tokens", "Überfluss", "co-operate", "1999", "...", "don't", "\n", "слово", "x=y+1;", "internationalisation"]
    return list(enumerate(ODD + [" ".join(pick.choices(words, k=pick.randrange(1, 60))) for _ in range(60)] + ["the tokens"] * 12))


@pytest.fixture(scope="module")
def expected():
    """Both libraries on whole texts, with every pair of tokens compared byte by byte."""
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, BYTE_MODEL))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_MODEL))
    links, groups, sizes = {}, {}, {}
    for i, text in made_up():
        links[i], groups[i], sizes[i] = [], "", (0, 0, 0)
        if not text:
            continue
        whole = " " + text
        enc = one.encode(whole, add_special_tokens=False)
        b_ids = two.encode(text)
        b_bytes = [bytes([int(p[3:5], 16)]) if two.is_byte(t) else p.replace("▁", " ").encode() for t, p in zip(b_ids, map(two.id_to_piece, b_ids))]
        if b"".join(b_bytes) != whole.encode():
            continue
        # The signs of a byte-level token are one for each byte.
        a_ends, b_ends, at = [], [], 0
        for t in enc.tokens:
            a_ends.append(at := at + len(t))
        at = 0
        for t in b_bytes:
            b_ends.append(at := at + len(t))
        assert a_ends[-1] == b_ends[-1] == len(whole.encode())
        links[i] = [(a, b) for a, end, start in zip(enc.ids, a_ends, [0, *a_ends]) for b, e, s in zip(b_ids, b_ends, [0, *b_ends]) if s < end and start < e]
        parts, low = [], 0
        for end in sorted({*a_ends} & {*b_ends}):
            parts.append("|".join(",".join(str(t) for t, e in zip(ids, ends) if low < e <= end) for ids, ends in ((enc.ids, a_ends), (b_ids, b_ends))))
            low = end
        groups[i], sizes[i] = ";".join(parts), (len(enc.ids), len(b_ids), len(parts))
    held = Counter(p for own in links.values() for p in set(own))
    top = defaultdict(int)
    for (a, _), n in held.items():
        top[a] = max(top[a], n)
    return {i: (*sizes[i], len(own), sum(held[p] == top[p[0]] for p in own), sum(held[p] for p in own), groups[i]) for i, own in links.items()}


def scored(docs):
    return score_links(stored(link_blocks(docs, default_models()), "links")).collect()


def test_links_equal_the_libraries(spark, expected):
    df = spark.createDataFrame(made_up(), "doc_id long, text string").repartition(4)
    got = scored(df)
    assert len(got) == len(expected)
    for r in got:
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"], r["groups"]) == expected[r["doc_id"]], r["doc_id"]


def test_texts_keep_their_columns(spark, expected):
    df = spark.createDataFrame(made_up(), "doc_id long, text string").withColumn("groups", F.lit(1)).withColumn("pair", F.lit("x"))
    got = align_texts(df, default_models())
    assert got.columns == ["doc_id", "text", "pair", "n_a", "n_b", "n_groups", "n_links", "groups"]
    assert all((*r[3:7], r["groups"]) == (*expected[r["doc_id"]][:4], expected[r["doc_id"]][6]) for r in got.collect())


def test_no_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert scored(empty) == []
    blank = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert [sum(r[1:5]) for r in scored(blank)] == [0, 0, 0]


class Counted:
    """A tokenizer that counts the texts it is given."""

    def __init__(self, own, method):
        self.own, self.texts = getattr(own, method), 0
        setattr(self, method, self.encode_counted)

    def encode_counted(self, texts, **options):
        self.texts += len(texts)
        return self.own(texts, **options)


def test_chunks_are_encoded_in_runs():
    aligner = Aligner(default_models())
    # Made-up words, and some texts that end with white space or that a tokenizer doesn't spell.
    texts = [" ".join(f"word{i}" for i in range(k, k + 400)) for k in range(0, 4000, 400)]
    chunks = cut_chunks(pa.array([*texts[:5], *ODD, *texts[5:]])).distinct
    alone = [aligner(chunks.slice(i, 1).take(pa.array([0]))) for i in range(len(chunks))]
    aligner.a, aligner.b = Counted(aligner.a, "encode_batch_fast"), Counted(aligner.b, "encode")
    found = aligner(chunks)
    for name in ("good", "n_a", "n_b", "n_groups", "n_links", "links"):
        assert np.array_equal(getattr(found, name), np.concatenate([getattr(one, name) for one in alone])), name
    assert found.groups.to_pylist() == [one.groups[0].as_py() for one in alone]
    assert not found.good.all()
    assert max(aligner.a.texts, aligner.b.texts) < len(chunks) / 8
