"""Smallest-reachable-id labelling and connected components, as iterated DataFrame joins.

* Bounded reach (``max_hops``): that many rounds in which a node takes the least label of
  its successors.
* Transitive reach where every node has at most one successor: each round doubles the
  distance that a node's link spans, so a chain of n links takes about log2(n) rounds.
* Transitive reach on other graphs: a node takes the least label of its successors, and of the node
  that its label names. Links to nodes that lead nowhere further are then dropped, and links to nodes
  with a single successor go on to that one, so paths with side branches shrink by half each round.
* Components: alternating large-star and small-star steps, which rewire all links of a
  component to its least node in few rounds, whatever the order of ids along a path.

The driver only keeps the round number and one number that tells whether a round changed
anything. Every round is checkpointed to the shared checkpoint folder, which bounds the
lineage and lets a lost executor's work be recomputed from the last round. Hub nodes show up
as hot join keys; adaptive execution splits those partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


class NoFixedPoint(RuntimeError):
    """Raised when labels still change at the iteration cap; no partial answer is returned."""


def _edges(links: DataFrame, src: str, dst: str) -> DataFrame:
    e = links.select(F.col(src).cast("bigint").alias("a"), F.col(dst).cast("bigint").alias("b")) \
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
    return e.where(F.col("a") != F.col("b")).distinct()


def _nodes(users: DataFrame, user_id: str, edges: DataFrame) -> DataFrame:
    ids = users.select(F.col(user_id).cast("bigint").alias("v")).where(F.col("v").isNotNull())
    return ids.unionByName(edges.select(F.col("a").alias("v"))) \
        .unionByName(edges.select(F.col("b").alias("v"))).distinct()


def _step(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """One round: labels (v, m) -> (v, m', previous m)."""
    via_edges = (edges.join(labels.select(F.col("v").alias("b"), F.col("m").alias("mb")), "b")
                 .groupBy("a").agg(F.min("mb").alias("me")).withColumnRenamed("a", "v"))
    return labels.join(via_edges, "v", "left") \
        .select("v", F.least("m", F.coalesce("me", "m")).alias("m"), F.col("m").alias("prev"))


def _contract(labels: DataFrame, edges: DataFrame, max_rounds: int) -> DataFrame:
    """Labels of any graph, after rounds that also shorten it, until none changes.

    A link may skip a node with one successor, or drop a node with none, because its start has just
    taken that node's label and keeps its way to all that lies behind it.
    """
    for _ in range(max_rounds):
        following = _step(labels, edges)
        named = labels.select(F.col("v").alias("jm"), F.col("m").alias("mm"))
        following = following.join(named, following["m"] == named["jm"], "left") \
            .select("v", F.least("m", F.coalesce("mm", "m")).alias("m"), "prev").checkpoint(eager=True)
        if following.where(F.col("m") != F.col("prev")).limit(1).count() == 0:
            return following.drop("prev")
        labels = following.drop("prev")
        onward = edges.groupBy(F.col("a").alias("b")).agg(F.count(F.lit(1)).alias("ways"), F.min("b").alias("next"))
        edges = edges.join(onward, "b").select("a", F.when(F.col("ways") == 1, F.col("next"))
                                               .otherwise(F.col("b")).alias("b")) \
            .where("a <> b").distinct().checkpoint(eager=True)
    raise NoFixedPoint(f"labels still changing after {max_rounds} rounds")


def _double(labels: DataFrame, edges: DataFrame, max_rounds: int) -> DataFrame:
    """Labels where every node has at most one successor.

    After round k a node knows the least id of its next 2^k nodes and the node behind them.
    Chains end and drop out; on a cycle the rounds stop when they have spanned all nodes.
    """
    chains = labels.join(edges.select(F.col("a").alias("v"), F.col("b").alias("far")), "v", "left") \
        .checkpoint(eager=True)
    span, nodes = 1, chains.count()
    for _ in range(max_rounds):
        ahead = chains.select(F.col("v").alias("far"), F.col("m").alias("far_m"),
                              F.col("far").alias("further"))
        chains = chains.join(ahead, "far", "left").select(
            "v", F.least("m", F.coalesce("far_m", "m")).alias("m"), F.col("further").alias("far")
        ).checkpoint(eager=True)
        span *= 2
        if span > nodes or chains.where(F.col("far").isNotNull()).limit(1).count() == 0:
            return chains.select("v", "m")
    raise NoFixedPoint(f"chains still open after {max_rounds} rounds")


def connected_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``(v, m)``: the least node ``m`` of the component of every linked node ``v``.

    ``edges`` has bigint columns ``a`` and ``b``; direction, order, repeats and self-links do
    not matter. Nodes without a link to another node are not returned.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .where("a <> b").distinct().checkpoint(eager=True)
    fingerprint = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    state = links.select(fingerprint).first()[0]
    if max_rounds is None:
        max_rounds = 10 + int(math.log2(state[0] + 1)) ** 2
    for _ in range(max_rounds):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        # Large star: a node hands its larger neighbours to the least one around it.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .distinct()
        # Small star: a node and its smaller neighbours go to the least of them.
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        ).select("e.*").where("a <> b").distinct()
        links = small.checkpoint(eager=True)
        before, state = state, links.select(fingerprint).first()[0]
        if state == before:
            return links.select(F.col("a").alias("v"), F.col("b").alias("m"))
    raise NoFixedPoint(f"components still changing after {max_rounds} rounds")


def min_reachable_label(users: DataFrame, links: DataFrame, user_id: str = "id",
                        src: str = "id1", dst: str = "id2", undirected: bool = False,
                        max_hops: int | None = None, max_rounds: int | None = None) -> DataFrame:
    """``(id, new_id)`` per distinct user: the least id reachable from it (itself included).

    ``max_hops`` bounds the number of forward link steps; ``None`` means any number.
    With ``undirected`` the links are read in both directions (connected components).
    Link endpoints need not be users; NULL endpoints are ignored. The rounds allowed grow with
    the graph unless ``max_rounds`` sets them; :class:`NoFixedPoint` is raised when they do not
    suffice.
    """
    spark = users.sparkSession
    checkpoint_root(spark)
    edges = _edges(links, src, dst).checkpoint(eager=True)
    ids = users.select(F.col(user_id).cast("bigint").alias("v")).where(F.col("v").isNotNull()) \
        .distinct()
    if undirected:
        labels = connected_components(edges, max_rounds)
        return ids.join(labels, "v", "left").select(
            F.col("v").alias("id"), F.coalesce("m", "v").alias("new_id")).orderBy("id")
    labels = _nodes(users, user_id, edges).select("v", F.col("v").alias("m")).checkpoint(eager=True)
    if max_hops is not None:
        for _ in range(max_hops):
            labels = _step(labels, edges).drop("prev").checkpoint(eager=True)
    else:
        forks = edges.groupBy("a").count().where("count > 1").limit(1).count()
        # No shortest path is longer than the number of links.
        allowed = max_rounds or edges.count() + 2
        labels = (_contract if forks else _double)(labels, edges, allowed)
    return ids.join(labels, "v").select(F.col("v").alias("id"), F.col("m").alias("new_id")) \
        .orderBy("id")


def resolve_ids_bounded(users: DataFrame, links: DataFrame, max_hops: int = 3,
                        **cols) -> DataFrame:
    """Least id within ``max_hops`` forward steps of each user."""
    return min_reachable_label(users, links, max_hops=max_hops, **cols)


def resolve_ids_recursive(users: DataFrame, links: DataFrame, max_rounds: int | None = None,
                          **cols) -> DataFrame:
    """Least id reachable by following links forwards any number of times."""
    return min_reachable_label(users, links, max_rounds=max_rounds, **cols)


def resolve_ids_components(users: DataFrame, links: DataFrame, max_rounds: int | None = None,
                           **cols) -> DataFrame:
    """Least id of each user's connected component, links read in both directions."""
    return min_reachable_label(users, links, undirected=True, max_rounds=max_rounds, **cols)
