"""Repeated strings against a search that compares all strings byte by byte."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tidemark.llm import repeated_text

SCHEMA = "doc_id long, text string, alone string, piece int, copies string"


def _plain(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[p:p + 400] for b in data for p in range(len(b) - 399))
    out = []
    for b in data:
        gone = {q for p in range(len(b) - 399) if seen[b[p:p + 400]] > 1 for q in range(p, p + 400)}
        out.append((len(b), len(gone), sum(q - 1 not in gone for q in gone), bytes(x for q, x in enumerate(b) if q not in gone)))
    return out


def _run(spark, ids, texts):
    df = spark.createDataFrame([(i, t, "a", 1, "c") for i, t in zip(ids, texts)], SCHEMA).repartition(3)
    return [(r[0], r[1], r[2], r[3], bytes(r[4])) for r in repeated_text.remove_repeats(df).collect()]


def _corpus():
    rng = random.Random(9)

    def noise(n):
        return "".join(rng.choice("abcdefgh é") for _ in range(n))

    shared = [noise(n) for n in (380, 399, 400, 401, 700, 2500)]
    texts = [noise(rng.randint(0, 900)) + rng.choice(shared)[rng.choice([0, 0, 3]):] + noise(rng.randint(0, 300))
             for _ in range(60)]
    near = noise(3000)
    texts += [near[:k] + "#" + near[k + 1:] for k in (0, 399, 400, 401, 1500, 2999)]
    texts += [near + shared[5] + near, "ab" * 900, "z" * 400, "z" * 401, texts[0], texts[0], shared[2], None, "", "short", "short"]
    return texts


@pytest.mark.parametrize("piece_bytes", [256 << 10, 3000])
def test_repeats_equal_a_byte_by_byte_search(spark, monkeypatch, piece_bytes):
    monkeypatch.setattr(repeated_text, "PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(repeated_text, "BROADCAST_BYTES", 0 if piece_bytes < 4000 else 1 << 20)
    texts = _corpus()
    # Ids repeat, and some are missing.
    ids = [None if i % 9 == 0 else i // 2 for i in range(len(texts))]
    assert Counter(_run(spark, ids, texts)) == Counter((i, *r) for i, r in zip(ids, _plain(texts)))


def test_no_texts(spark):
    assert _run(spark, [], []) == []
    assert _run(spark, [1], [None]) == [(1, 0, 0, 0, b"")]
