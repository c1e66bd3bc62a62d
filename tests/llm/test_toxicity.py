import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from changeflow.llm import toxicity

LABELLED = [("Ann reads old books.", 0), ("ann reads a book", 0), ("you rotten fool!", 1), ("you fool", 1), ("", 0), ("old old fool ann", 1)]
OTHER = ["a fool reads", "rotten eggs and old rotten wood", None, "Ann's new words"]


def _words(text):
    return [w.strip(".,;:!?\"'()[]%&$#*|-") for w in (text or "").lower().split()]


def _pairs(text):
    words = _words(text)
    return list(zip(["<start>", *words], words))


def _ratios(texts):
    """The same models from plain counters, a word at a time."""
    known = {w for t, _ in LABELLED for w in _words(t)}
    contexts = defaultdict(set)
    for text in [*(t for t, _ in LABELLED), *OTHER]:
        for before, word in _pairs(text):
            contexts[word if word in known else None].add(before)
    # The start mark counts as a known word that follows nothing; it and missing words weigh one.
    total = sum(max(len(contexts[w]), 1) for w in [*known, None]) + 1
    d = toxicity.DISCOUNT

    def log_p(label, before, word):
        seen = Counter(p for t, k in LABELLED if k == label for p in _pairs(t))
        follows = Counter(w for _, w in seen)
        single = (max(follows[word] - d, 0) + d * len(follows) * max(len(contexts[word if word in known else None]), 1) / total) / len(seen)
        after = {p: n for p, n in seen.items() if p[0] == before}
        if not after:
            return math.log(single)
        n = sum(after.values())
        return math.log(max(seen[before, word] - d, 0) / n + d * len(after) / n * single)

    return [log_p(1, *p) - log_p(0, *p) for t in texts for p in _pairs(t)]


def test_ratios_equal_plain_counters(spark):
    labelled = spark.createDataFrame(LABELLED, "text string, label int")
    docs = spark.createDataFrame([(t,) for t in [*(t for t, _ in LABELLED), *OTHER]], "text string")
    counts = toxicity.count_pairs(labelled)
    known = np.unique(np.append(counts["word"], toxicity.START))
    weight = np.arange(len(known)) * toxicity.PART_WORDS  # words in one part and in several
    texts = [*(t for t, _ in LABELLED), *OTHER, "unseen words fool you"]
    got, _, first = toxicity.log_ratios(counts, known, toxicity.count_contexts(docs, known, weight)).of(pa.array(texts, pa.string()))
    assert list(np.diff(first)) == [len(_words(t)) for t in texts]
    assert got.tolist() == pytest.approx(_ratios(texts), abs=1e-5)


def test_insults_are_told_from_ordinary_words(spark):
    # Made-up texts: one word in forty tells the toxic ones.
    rng = random.Random(3)

    def text(toxic):
        words = [f"w{rng.randrange(300)}" for _ in range(40)]
        if toxic:
            words[rng.randrange(40)] = rng.choice(["zork", "blarg"])
        return " ".join(words)

    rows = [(i, text(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    wrong = [r.doc_id for r in toxicity.toxicity_scores(docs, labels).collect()
             if (r.score >= toxicity.THRESHOLD) != (r.doc_id % 4 == 0)]
    assert len(wrong) <= 12
