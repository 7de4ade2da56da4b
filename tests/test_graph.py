"""Id resolution against breadth-first search and union-find on made-up graphs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators import graph

USERS = [1, 2, 3, 4, 5, 7, 8]
LINKS = [(1, 2), (2, 3), (5, 1)]


def _frames(spark, users, links):
    u = spark.createDataFrame([(x,) for x in users], "id bigint")
    l = spark.createDataFrame(links or [], "id1 bigint, id2 bigint")
    return u, l


def _reach(users, links, hops=None, undirected=False):
    adj = defaultdict(set)
    for a, b in links:
        if a is None or b is None:
            continue
        adj[a].add(b)
        if undirected:
            adj[b].add(a)
    out = {}
    for u in set(users):
        seen, frontier, depth = {u}, {u}, 0
        while frontier and (hops is None or depth < hops):
            frontier = {w for v in frontier for w in adj[v]} - seen
            seen |= frontier
            depth += 1
        out[u] = min(seen)
    return out


def test_worked_example(spark):
    u, l = _frames(spark, USERS, LINKS)
    as_dict = lambda df: {r.id: r.new_id for r in df.collect()}
    assert as_dict(graph.resolve_ids_bounded(u, l)) == {1: 1, 2: 2, 3: 3, 4: 4, 5: 1, 7: 7, 8: 8}
    assert as_dict(graph.resolve_ids_recursive(u, l)) == {1: 1, 2: 2, 3: 3, 4: 4, 5: 1, 7: 7, 8: 8}
    assert as_dict(graph.resolve_ids_components(u, l)) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 1, 7: 7, 8: 8}
    u, l = _frames(spark, USERS, LINKS + [(7, 8)])
    assert as_dict(graph.resolve_ids_components(u, l)) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 1, 7: 7, 8: 7}


def test_cycles_chains_hubs_and_outside_endpoints(spark):
    chain = [(k, k - 1) for k in range(30, 20, -1)]
    cycle = [(40, 41), (41, 42), (42, 40)]
    extras = [(50, 50), (60, 61), (60, 62), (61, 63), (62, 63), (70, 5), (None, 70)]
    links = chain + cycle + extras
    users = list(range(20, 31)) + [40, 41, 42, 50, 60, 61, 62, 63, 70]
    u, l = _frames(spark, users, links)
    for fn, kw in [(graph.resolve_ids_bounded, {"hops": 3}), (graph.resolve_ids_recursive, {}),
                   (graph.resolve_ids_components, {"undirected": True})]:
        got = {r.id: r.new_id for r in fn(u, l).collect()}
        assert got == _reach(users, links, **kw)


def test_iteration_cap_raises_instead_of_returning_partial_labels(spark):
    links = [(k, k - 1) for k in range(200, 0, -1)]
    u, l = _frames(spark, [200], links)
    with pytest.raises(graph.NoFixedPoint):
        graph.resolve_ids_recursive(u, l, max_rounds=2)


edges = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), max_size=25)


@settings(max_examples=6, deadline=None)
@given(edges)
def test_random_graphs(spark, links):
    users = list(range(0, 13, 2))
    u, l = _frames(spark, users, links)
    assert {r.id: r.new_id for r in graph.resolve_ids_recursive(u, l).collect()} == _reach(users, links)
    assert {r.id: r.new_id for r in graph.resolve_ids_components(u, l).collect()} == \
        _reach(users, links, undirected=True)


def test_long_path_with_shuffled_ids_needs_few_rounds(spark):
    order = list(range(1000))
    random.Random(5).shuffle(order)
    u, l = _frames(spark, order, list(zip(order, order[1:])))
    got = {r.id: r.new_id for r in graph.resolve_ids_components(u, l, max_rounds=20).collect()}
    assert got == dict.fromkeys(order, 0)
    least, want = 1000, {}
    for node in reversed(order):
        least = want[node] = min(least, node)
    assert {r.id: r.new_id for r in graph.resolve_ids_recursive(u, l, max_rounds=11).collect()} == want


def test_long_path_with_side_branches_takes_few_rounds(spark):
    rng = random.Random(6)
    ids = rng.sample(range(100_000), 20_000)
    path, sides = ids[:10_000], ids[10_000:]
    links = list(zip(path, path[1:])) + list(zip(path[::2], sides)) + list(zip(sides, sides[5000:]))[::7]
    got = graph.resolve_ids_recursive(spark.createDataFrame([(v,) for v in ids], "id long"),
                                      spark.createDataFrame(links, "id1 long, id2 long"), max_rounds=25)
    after = {}
    for a, b in links:
        after.setdefault(a, []).append(b)
    want = {}
    for v in reversed(path + sides):
        want[v] = min([v] + [want[b] for b in after.get(v, [])])
    assert {r.id: r.new_id for r in got.collect()} == want
