"""Ranked search against a plain scoring of every item with every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from tidemark.llm import lexical_search

DOCS = "doc_id long, text string, n int, score string, words string"
ITEMS = "item_id long, text string, terms string, term string"


def _words(text):
    return re.findall(r"(?:[0-9a-z]|[^\x00-\x7f])+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items, k=50):
    counted = [(i, Counter(_words(t)), len(_words(t))) for i, t in docs]
    n_docs, n_terms = sum(n > 0 for *_, n in counted), sum(n for *_, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    own = {}
    for i, text in items:
        own.setdefault(i, set()).update(_words(text))
    out = set()
    for item, wanted in own.items():
        scored = []
        for doc, c, n in counted:
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 20 * (50 + 50 * n * n_docs // n_terms)))
                        for t in wanted if c[t])
            if score > 0:
                scored.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return out


def _run(spark, docs, items, **how):
    return [tuple(r) for r in lexical_search.search(
        spark.createDataFrame([(*d, 1, "s", "w") for d in docs], DOCS).repartition(3),
        spark.createDataFrame([(*i, "t", "t") for i in items], ITEMS), **how).collect()]


def _sample(seed):
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(60)] + ["Ärger", "ärger", "É", "a_b", "x-Y", "1.5", " ", "K"]

    def text(most):
        return rng.choice([" ", "\n", "."]).join(rng.choice(words[:rng.choice([5, 68])]) for _ in range(rng.randint(0, most)))

    docs = [(i, text(40)) for i in range(300)] + [(300 + i, "w1 w2 w3") for i in range(80)]
    docs += [(400, None), (401, ""), (402, "..."), (403, " ".join(rng.choices(words, k=30_000)))]
    return docs, [(i, text(12)) for i in range(90)] + [(90, None), (91, "nowhere"), (92, "w1 w1 W1"), (92, "w7")]


def test_search_equals_plain_scoring(spark, monkeypatch):
    docs, items = _sample(1)
    want = _plain(docs, items)
    got = _run(spark, docs, items)
    assert len(got) == len(want) and set(got) == want
    # Small tiles and several passes give the same.
    for name, value in [("ITEM_TILE", 7), ("DOCUMENT_TILE", 11), ("WORD_TILE", 3), ("WORDS_PER_PASS", 200)]:
        monkeypatch.setattr(lexical_search, name, value)
    assert set(_run(spark, docs, items)) == want


def test_missing_and_repeated_ids_and_empty_tables(spark):
    docs = [(None, "a b"), (1, "a"), (1, "a"), (2, "b")]
    got = _run(spark, docs, [(None, "a"), (None, "b"), (5, "a")])
    assert sorted((str(r[0]), r[1], r[2]) for r in got) == [("5", 1, 1), ("5", 2, 1), ("None", 1, 2), ("None", 2, 1),
                                                            ("None", 3, 1)]
    assert _run(spark, [], [(1, "a")]) == _run(spark, docs, []) == []


def test_products_stay_exact_beyond_one_double(monkeypatch):
    weights = np.array([[float(2 ** 26 + 1)] * 5, [1.0] * 5])
    row, place = np.arange(5), np.zeros(5, int)
    scores = lexical_search.tile_scores(weights, row, place, np.full(5, 2 ** 25 + 1), 1)
    assert scores.tolist() == [[5 * (2 ** 26 + 1) * (2 ** 25 + 1)], [5 * (2 ** 25 + 1)]]
