"""Each operator against a brute-force version, an exact round trip or held-out accuracy.

All texts, addresses and numbers here are made up for the tests.
"""


import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from changeflow.llm import (
    decontamination, encoding, neighbours, personal_data, pieces, quality, repeats, similar, token_counts, toxicity, urls,
)
from changeflow.llm.components import connected
from tests.conftest import data_dir

SPACE = r"[^\x20\x09-\x0D]+"
MODEL = pieces.default_model()


def made_up(n, seed, vocabulary=3000):
    rng = random.Random(seed)
    return [f"w{int(rng.paretovariate(0.4)) % vocabulary}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, runs of one word, and odd rows."""
    rng = random.Random(7)
    shared, out = made_up(60, 1), []
    for i in range(40):
        words = made_up(rng.randint(1, 150), 100 + i)
        if i % 3 == 0:
            at = rng.randint(0, len(words))
            words[at:at] = shared[:rng.randint(10, 60)]
        out.append(words)
    for i in range(20):
        copy = list(out[i % 7 + 10])
        for _ in range(i % 4):
            copy[rng.randrange(len(copy))] = f"edit{i}"
        out.append(copy)
    out += [["again"] * 30, ["Again"] * 13, ["again"] * 45, ["one"], ["one"], ["a", "b", "c", "d"], ["A", "b", "c", "D"]]
    rows = [" ".join(w) for w in out] + ["", " \t\n", None, "tab\tand\x0bline\nÉtoile", out[3][0] + "\x85x"]
    return list(enumerate(rows, 5))


def frame(spark, rows, extra=True):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.selectExpr("*", "'x' AS node", "'y' AS spans", "1 AS label", "2 AS root") if extra else df


def test_repeated_passages_match_brute_force(spark, texts):
    words = {d: re.findall(SPACE, t or "") for d, t in texts}
    first = {}
    for d, w in words.items():
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i:i + 13]), d)
    got = {r.doc_id: r for r in repeats.remove_repeats(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    removed = 0
    for d, w in words.items():
        gone = set()
        for i in range(len(w) - 12):
            if first[tuple(w[i:i + 13])] < d:
                gone.update(range(i, i + 13))
        removed += len(gone)
        assert (got[d].n_words, got[d].n_removed) == (len(w), len(gone))
        assert got[d].kept_text == " ".join(x for i, x in enumerate(w) if i not in gone)
    assert removed > 500


def _components(texts):
    sets = {}
    for d, t in texts:
        w = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[d] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((root[a], root[b]))[::-1]
                root = {d: new if r == old else r for d, r in root.items()}
    return {(d, len(s), root[d]) for d, s in sets.items()}


@pytest.mark.parametrize("part", [similar.GROUP_BYTES, 4000])
def test_similar_groups_match_brute_force(spark, texts, monkeypatch, part):
    monkeypatch.setattr(similar, "GROUP_BYTES", part)  # the small size compares groups part by part
    want = _components(texts)
    assert {tuple(r) for r in similar.similar_groups(frame(spark, texts)).collect()} == want
    assert len({c for _, _, c in want}) < len(want) - 10


def test_connected_finds_long_paths(spark):
    edges = [(i, i + 1) for i in range(20)] + [(40, 30), (30, 35), (50, 50)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, 30: 30, 35: 30, 40: 30}


def test_token_ids_equal_the_library(spark, texts):
    rows = texts + [(1000 + i, t) for i, t in enumerate(
        ["  two  spaces ", "x" + " " * 40 + "y", "日本語 ✓ 😀 \x00", "ab" * 300, "▁mark", "======----"])]
    own = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = encoding.decode_texts(encoding.encode_texts(frame(spark, rows), MODEL), MODEL).collect()
    for r in got:
        assert r.token_ids == own.encode(r.text or "")
        assert r.decoded == (r.text or "").replace("▁", " ")
        assert r.node == "x"


def test_token_counts_equal_the_library(spark, texts):
    with open(MODEL, "rb") as f:  # the same vocabulary, marked as a unigram model
        own = sentencepiece.SentencePieceProcessor(model_proto=f.read() + bytes([0x12, 2, 0x18, 1]))
    # Lines of known characters, as the library rounds its sums after an unknown one.
    lines = [(d, (t or "").split("\n")[0].replace("\t", " ").replace("\x0b", " ").strip()) for d, t in texts]
    lines = [(d, t) for d, t in lines if t.isascii() or "É" in t]
    for r in token_counts.count_tokens(frame(spark, lines), MODEL).join(spark.createDataFrame(lines, "doc_id long, text string"), "doc_id").collect():
        assert r.n_tokens == len(own.encode(r.text)), r.text


def test_highest_products_match_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(size=(300, 6)), np.tile(rng.normal(size=6), (40, 1))]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (950, [float("nan")] * 6), (951, [1.0, None, 0.0, 0.0, 0.0, 0.0])]
    vectors = neighbours.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = neighbours.highest_products(vectors, vectors.where("vec_id % 20 = 0")).collect()
    whole = np.floor(x.astype(np.float64) * 256)
    want = set()
    for q in range(0, len(x), 20):
        scores = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        want |= {(q, k, i, -s) for k, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in got} == want
    few = vectors.where("vec_id < 3")
    assert neighbours.highest_products(few, few).count() == 6


def test_copies_of_a_vector_leave_room_for_other_partners(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [9.0, 0.0])] * 8 + [(1, [8.0, 0.0])] + [(i, [9.0 - i, 0.0]) for i in range(2, 8)]
    vectors = neighbours.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = neighbours.highest_products(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 2, 3, 4, 5]


def test_verdicts_on_addresses(spark):
    cases = {
        "http://a.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://b.net/": ("b.net", "/", "net/", "block"),
        "https://b.net": ("b.net", "", None, "allow"),
        "https://example.com/de/x#y": ("example.com", "/de/x", "example.com/de/", "block"),
        "https://notexample.com/de/x": ("notexample.com", "/de/x", None, "allow"),
        "https://x.com/casino": ("x.com", "/casino", None, "block"),
        "https://x.com/casinos": ("x.com", "/casinos", None, "allow"),
        "https://x.com/free-free": ("x.com", "/free-free", None, "allow"),
        "https://x.com/free?q=poker": ("x.com", "/free", None, "block"),
        "a?b://c://d/e": ("c:", "//d/e", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages).collect()}
    assert got == dict(enumerate(cases.values()))


def _luhn(digits):
    return sum(int(c) if i % 2 == 0 else (2 * int(c) - 1) % 9 + 1 if c != "0" else 0 for i, c in enumerate(reversed(digits))) % 10 == 0


@pytest.mark.parametrize("part", [10, 1000])
def test_personal_data_matches_plain_patterns(spark, monkeypatch, part):
    monkeypatch.setattr(personal_data, "PART", part)
    parts = ["ann.b@mail.example.com", "a@b.c_d@e.f", "x@y", "@", "10.20.30.255", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111 1111 1111",
             "4111111111111112", "+1 (555) 010-9999", "+12", "+1+2 345 678 901 2", "😀é", "word", "0" * 400, ".", ", ", "-", " ", "tel ", "\n"]
    rng = random.Random(5)
    rows = [(i, "".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(12))) for i in range(300)] + [(900, ""), (901, None)]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    seen = Counter()
    for r in personal_data.find_personal_data(frame(spark, rows)).collect():
        want = []
        for k, (kind, pattern) in enumerate(plain.items()):
            for m in re.finditer(pattern, r.text or ""):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind == "phone" and not 9 <= len(digits) <= 15
                        or kind == "card" and not (12 <= len(digits) <= 19 and _luhn(digits))):
                    continue
                want.append((m.start(), k, kind, m.end(), m[0]))
                seen[kind] += 1
        assert [tuple(s) for s in r.checked] == sorted(want)
        assert set(want) <= {tuple(s) for s in r.spans}
    assert min(seen[k] for k in plain) > 20


def test_many_addresses_in_one_text_take_time_by_their_number(spark):
    def seconds(n, sep):
        text = sep.join(f"10.{i % 256}.{i // 256 % 256}.7" for i in range(n))
        began = time.time()
        row = personal_data.redact(frame(spark, [(1, text)])).collect()[0]
        assert row.text == sep.join(["<ip>"] * n)
        return time.time() - began

    seconds(100, " ")
    for sep in (" ", "\n"):
        assert seconds(20_000, sep) < 12 * seconds(2_000, sep)


def test_personal_data_is_learnt_from_all_candidates(spark, monkeypatch):
    """Made-up texts: 21,000 numbers that are nobody's, and 50 addresses, each taught in two notations."""
    docs = spark.range(21_050).selectExpr(
        "id AS doc_id", "IF(id < 50, concat('see ann', id, '@example.org now'), concat('see ', 1000000 + id, ' now')) AS text")
    kept = []
    monkeypatch.setattr(personal_data, "stored", lambda rows, name: kept.append(rows.localCheckpoint()) or kept[-1])
    personal_data.fit_judge(personal_data.in_parts(docs))
    assert {r.label: r.n for r in kept[0].groupBy("label").agg(F.sum("n").alias("n")).collect()} == {0.0: 21_000, 1.0: 100}


def test_personal_data_in_other_notations_is_found(spark):
    # All people, numbers and addresses are made up for the test.
    rng = random.Random(3)
    rows = []
    for i in range(400):
        digits = "".join(rng.choice("0123456789") for _ in range(9))
        rows.append((i, f"{' '.join(made_up(5, i))} phone: +1{digits[0]} {digits[1:4]} 555 {digits[4:8]} or mail: u{i}@mail{i % 9}.example.com. "
                        f"{' '.join(made_up(5, i + 900))} {digits} {' '.join(made_up(3, i))} {rng.randrange(10**9, 10**10)} of them"))
    rows += [(1000, "please phone: 12 345 555 6789 today"), (1001, "or mail: ann (at) host (dot) com today"), (1002, "we counted 1234567890 stars there")]
    got = {r.doc_id: r.text for r in personal_data.redact(frame(spark, rows)).where("doc_id >= 1000").collect()}
    assert got == {1000: "please phone: <number> today", 1001: "or mail: <address> today", 1002: rows[-1][1]}


def test_redaction_keeps_everything_else(spark):
    rows = [(1, "write to ann@mail.example.com or 10.0.0.1 now"), (2, "nothing"), (3, None)]
    got = {r.doc_id: r for r in personal_data.redact(frame(spark, rows)).collect()}
    assert got[1].text == "write to <email> or <ip> now"
    assert (got[2].text, got[3].text, got[1].spans) == ("nothing", None, "y")


def test_benchmark_questions_are_found_with_other_slots(spark):
    asked = "if Anna buys 12 apples at 3 euros and gives 12 of them to Peter how many euros did Anna spend on the rest"
    other = asked.replace("Anna", "Maria").replace("12", "7").replace("3 euros", "2 dollars").replace("euros", "dollars")
    around = " ".join(made_up(50, 9))
    rows = [(1, f"{around} {asked}, {around}"), (2, f"{other} {around}"), (3, around), (4, None), (5, ""), (None, asked),
            (6, other.replace("7 of", "9 of")), (7, " ".join(asked.split()[:9])), (1, asked), (8, "THE END OF ALL THINGS IS NEAR NOW AND HERE " * 9),
            (9, f"{around}!! {asked.upper()}!!"), (10, f"{asked.lower()} {around}")]
    items = spark.createDataFrame([(10, asked), (11, "too short"), (12, None)], "item_id long, text string")
    got = decontamination.benchmark_matches(frame(spark, rows), items)
    # 6 uses two numbers where the question has one, and 7 quotes less than half of it.
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 10), (2, 10), (9, 10), (10, 10)}
    assert decontamination.without_benchmark(frame(spark, rows), items).count() == len(rows) - 5


def test_short_benchmark_questions_are_found_at_every_place(spark):
    eight, four = "which river runs past the old stone mill", "why do cats purr"
    rows = [(i, " ".join([*made_up(i, i), eight, *made_up(20, 50 + i)])) for i in range(12)]
    rows += [(20 + i, " ".join([*made_up(i, i), four, *made_up(20, 50 + i)])) for i in range(12)]
    items = spark.createDataFrame([(1, eight), (2, four), (3, "Paris"), (4, "")], "item_id long, text string")
    got = decontamination.benchmark_matches(frame(spark, [*rows, (50, "why do dogs bark in London")]), items)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(i, 1) for i in range(12)} | {(20 + i, 2) for i in range(12)}


def test_benchmark_questions_are_found_with_longer_names_and_added_words(spark):
    train = "a train leaves Paris at noon and a second one follows it after lunch so when do both of them arrive in Rome"
    fruit = "my basket holds 3 apples and 5 pears so how many pieces of fruit are there in it"
    rows = [(1, train.replace("Paris", "New York")), (2, train.replace("second one", "second much slower one")),
            (3, train.replace("a second one", "one")), (4, fruit.replace("3", "4").replace("5", "4")), (5, train[:50])]
    rows = [(i, " ".join([*made_up(9, i), text, *made_up(9, 50 + i)])) for i, text in rows]
    items = spark.createDataFrame([(1, train), (2, fruit)], "item_id long, text string")
    got = decontamination.benchmark_matches(frame(spark, rows), items)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 1), (2, 1), (3, 1), (4, 2)}


def _held_out(spark, job, column):
    got = job(spark, data_dir("sf0.1")).join(spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet"), "doc_id")
    rows = got.where(f"held_out AND {column} IS NOT NULL").selectExpr("predicted", f"{column} AS label").collect()
    return Counter((r.label, r.predicted) for r in rows)


def test_quality_on_held_out_documents(spark):
    seen = _held_out(spark, quality.document_quality, "quality")
    assert seen[1, 1] >= 0.98 * (seen[1, 1] + seen[1, 0])
    assert seen[0, 0] >= 0.9 * (seen[0, 0] + seen[0, 1])


def test_toxicity_on_held_out_documents(spark):
    seen = _held_out(spark, toxicity.document_toxicity, "toxic")
    # About two toxic labels in five are on texts without any toxic word.
    assert seen[1, 1] >= 0.5 * (seen[1, 1] + seen[1, 0])
    assert seen[0, 1] <= 0.02 * (seen[0, 1] + seen[0, 0])


@pytest.mark.parametrize("rows", [[], [(None, None), (3, ""), (3, ""), (4, "x " * 50_000)]])
def test_odd_tables_give_a_row_per_document(spark, rows):
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(None, None, None), (3, 1, 1), (3, 0, 0)], "doc_id long, quality int, toxic int")
    for out in (
        repeats.remove_repeats(docs), similar.similar_groups(docs), token_counts.count_tokens(docs, MODEL),
        encoding.encode_texts(docs, MODEL), personal_data.find_personal_data(docs), personal_data.redact(docs),
        quality.quality_scores(docs, labels), toxicity.toxicity_scores(docs, labels), toxicity.toxicity_scores(docs, labels.limit(0)),
        decontamination.without_benchmark(docs, spark.createDataFrame([], "item_id long, text string")),
    ):
        assert len(out.collect()) == len(rows)


def test_pipeline_keeps_clean_documents_once(spark):
    import corpus_pipeline

    base = data_dir("sf0.01")
    out = corpus_pipeline.run(spark, base).toPandas()
    assert list(out.columns) == [*spark.read.parquet(f"{base}/documents.parquet").columns, "token_ids"]
    assert out["doc_id"].is_unique and 700 < len(out) < 1000
    questions = [r.text for r in spark.read.parquet(f"{base}/benchmark.parquet").collect()]
    assert not any(q in t for t in out["text"] for q in questions)
