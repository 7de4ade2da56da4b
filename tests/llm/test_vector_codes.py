"""Vector codes against plain comparison with every entry, in Python's whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tidemark.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, error string"


def _plain(vectors, labels):
    """The whole procedure with lists and loops."""
    rows = sorted((i, [math.floor(1024 * float(np.float32(x))) for x in v], label)
                  for (i, v), label in zip(vectors.items(), labels)
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    w = len(rows[0][1]) // 4
    cut = [[v[p * w:p * w + w] for _, v, _ in rows] for p in range(4)]
    books = [[list(x) for x in part[:256]] for part in cut]

    def assign(part, book):
        return [min((sum((a - b) ** 2 for a, b in zip(x, e)), n) for n, e in enumerate(book)) for x in part]

    for _ in range(4):
        for part, book in zip(cut, books):
            members = {}
            for x, (_, n) in zip(part, assign(part, book)):
                members.setdefault(n, []).append(x)
            for n, xs in members.items():
                book[n] = [sum(c) // len(xs) for c in zip(*xs)]
    found = [assign(part, book) for part, book in zip(cut, books)]
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    error = [sum(f[i][0] for f in found) for i in range(len(rows))]
    total = {}
    for (_, _, label), e in zip(rows, error):
        total[label] = total.get(label, 0) + e
    return {(i, "".join(f"{f[k][1]:02x}" for f in found), error[k], total[label], digest)
            for k, (i, _, label) in enumerate(rows)}


def _run(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    return [tuple(r) for r in vector_codes.compress_embeddings(spark, str(tmp_path)).collect()]


def test_codes_equal_plain_comparison(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = {i: [float(x) for x in rng.normal(size=8).round(1)] for i in range(330)}
    vectors |= {i: vectors[i - 330] for i in range(330, 380)}
    vectors |= {400: None, 401: [1.0] * 7 + [None], 402: [math.nan] + [0.0] * 7, 403: [math.inf] * 8, 404: [0.0] * 8}
    labels = [None if i % 7 == 0 else i % 3 for i in range(len(vectors))]
    got = _run(spark, tmp_path, [(i, v, label, "c", "e") for (i, v), label in zip(vectors.items(), labels)])
    want = _plain(vectors, labels)
    assert len(got) == len(want) == 381 and set(got) == want


@pytest.mark.parametrize("spread", [2, 40, 5000])
def test_tree_search_finds_the_first_of_the_nearest_entries(spread):
    rng = np.random.default_rng(spread)
    entries = rng.integers(-spread, spread + 1, size=(256, 3))
    queries = np.concatenate([rng.integers(-spread, spread + 1, size=(3000, 3)), entries])
    far = vector_codes.squared(queries, entries)
    number, distance = vector_codes.search(vector_codes.build(np.arange(256), entries), queries)
    assert (number == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def test_odd_vectors(spark, tmp_path):
    assert _run(spark, tmp_path / "empty", []) == []
    rows = [(1, [0.5, -0.25], 1, "c", "e"), (1, [0.5, -0.25, 0.0], 1, "c", "e"), (2, [3e38] * 5, None, "c", "e")]
    got = _run(spark, tmp_path / "short", rows)
    assert sorted(r[0] for r in got) == [1, 1, 2] and all(r[2] == r[3] == 0 for r in got)
