"""Shards: even, gapless, and equal texts together."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tidemark.llm import sharding

SCHEMA = "doc_id long, text string, shard string, link string, n int"


def _place(spark, texts, shards, ids=None):
    rows = [(i, t, "s", "l", 1) for i, t in zip(ids or range(len(texts)), texts)]
    return sharding.place(spark.createDataFrame(rows, SCHEMA).repartition(3), shards, carry=["text", "shard"]).collect()


def _check_even(rows, n, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert sum(sizes) == n == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def _cut(rows):
    """Rows that are not in the shard where most rows with their text are."""
    groups = defaultdict(Counter)
    for r in rows:
        groups[r.document.text][r.shard] += 1
    return sum(sum(g.values()) - max(g.values()) for g in groups.values())


@pytest.mark.parametrize("copies, single", [((2, 3, 5, 17), 400), ((2, 3, 4), 0)])
def test_groups_of_copies_stay_whole(spark, copies, single):
    rng = random.Random(1)
    texts = [f"text {g}" for g in range(200) for _ in range(rng.choice(copies))] + [f"alone {i}" for i in range(single)]
    rows = _place(spark, texts, 8)
    _check_even(rows, len(texts), 8)
    # Only the ends of the shards may cut a group.
    assert _cut(rows) <= 8 * max(copies)


def test_a_text_larger_than_a_shard_fills_whole_shards(spark):
    texts = ["hot"] * 900 + [f"pair {i // 2}" for i in range(600)] + [f"alone {i}" for i in range(900)]
    rows = _place(spark, texts, 8)
    _check_even(rows, len(texts), 8)
    hot = Counter(r.shard for r in rows if r.document.text == "hot")
    assert max(hot.values()) > 250
    assert _cut([r for r in rows if r.document.text != "hot"]) <= 30


def test_missing_texts_repeated_ids_and_small_tables(spark):
    texts = [None, None, "", "", "é", "x" * 100_000, "x" * 100_000]
    rows = _place(spark, texts, 3, ids=[None, 1, 1, 1, 2, None, 3])
    _check_even(rows, 7, 3)
    assert Counter((r.doc_id, r.size, r.text_crc32, r.document.text, r.document.shard) for r in rows) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), t, "s")
        for i, t in zip([None, 1, 1, 1, 2, None, 3], texts))
    assert _place(spark, [], 8) == []
    _check_even(_place(spark, ["a", "a"], 8), 2, 8)
