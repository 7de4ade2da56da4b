"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are trained by rounds of assignment and averaging in whole numbers, so every run gives
the same ones. The nearest entry is found in a geometric near-neighbour access tree: each node has
a few split points, which know how near and how far the entries of every subtree lie. A subtree
that can't hold an entry as near as the best one so far is left out. Distances are compared as
whole numbers; only the bounds use square roots, widened so that rounding never leaves out a tie.

A codebook has at most ``ENTRIES`` entries, so trees and the sums of a round stay small, however
many vectors there are.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_table, staged

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Whole components are kept within these bounds, so that squared distances fit 64 bits.
LIMIT = 1 << 25
# Split points of a tree node, and entries that are compared without splitting them further.
SPLITS = 8
LEAF = 8
# Relative widening of bounds against rounding, far above the error of a square root.
WIDENING = 1e-9
BATCH = 8192


def squared(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances, one row per query."""
    return ((queries[:, None, :] - points[None, :, :]) ** 2).sum(axis=2)


@dataclass
class Node:
    """Entries under one node: its split points, and per other split the range of distances from
    each split point to that split and its subtree."""

    ids: np.ndarray
    points: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None
    children: list[Node | None] = field(default_factory=list)


def build(ids: np.ndarray, points: np.ndarray) -> Node:
    """A tree over the entries ``points`` with numbers ``ids``."""
    if len(ids) <= LEAF:
        return Node(ids, points)
    # Each next split point is the entry farthest from those chosen before.
    chosen = [0]
    nearest = squared(points, points[:1])[:, 0]
    while len(chosen) < SPLITS and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(points, points[chosen[-1:]])[:, 0])
    if len(chosen) == 1:
        return Node(ids, points)
    far = squared(points, points[chosen])
    home = far.argmin(axis=1)
    home[chosen] = np.arange(len(chosen))
    reach = np.sqrt(far.astype(np.float64))
    node = Node(ids[chosen], points[chosen], np.empty((len(chosen),) * 2), np.empty((len(chosen),) * 2))
    rest = np.ones(len(ids), bool)
    rest[chosen] = False
    for child in range(len(chosen)):
        under = home == child
        node.low[:, child] = reach[under].min(axis=0) * (1 - WIDENING)
        node.high[:, child] = reach[under].max(axis=0) * (1 + WIDENING)
        node.children.append(build(ids[under & rest], points[under & rest]) if (under & rest).any() else None)
    return node


def search(tree: Node, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each query's nearest entry, ties to the lower number."""
    best = np.full(len(queries), np.iinfo(np.int64).max)
    entry = np.full(len(queries), np.iinfo(np.int64).max)

    def visit(node: Node, rows: np.ndarray) -> None:
        far = squared(queries[rows], node.points)
        near = far.min(axis=1)
        number = np.where(far == near[:, None], node.ids, np.iinfo(np.int64).max).min(axis=1)
        better = (near < best[rows]) | ((near == best[rows]) & (number < entry[rows]))
        best[rows[better]], entry[rows[better]] = near[better], number[better]
        if not node.children:
            return
        away, own = np.sqrt(far.astype(np.float64)), far.argmin(axis=1)
        # A query first goes where it is closest, which shrinks its radius for the other subtrees.
        for closest in (True, False):
            for child, below in enumerate(node.children):
                if below is None:
                    continue
                at = np.flatnonzero((own == child) == closest)
                radius = np.sqrt(best[rows[at]].astype(np.float64))[:, None] * (1 + WIDENING)
                possible = ((away[at] * (1 - WIDENING) - radius <= node.high[:, child])
                            & (away[at] * (1 + WIDENING) + radius >= node.low[:, child])).all(axis=1)
                if possible.any():
                    visit(below, rows[at[possible]])

    if len(queries):
        visit(tree, np.arange(len(queries)))
    return entry, best


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is there and has only finite components."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.coalesce(finite, F.lit(False)))


def whole_parts(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as whole numbers, rows x parts x width; missing places at a vector's end are 0."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.zeros((len(lengths), PARTS * width), np.int64)
    filled = np.arange(PARTS * width) < lengths[:, None]
    whole[filled] = np.clip(np.floor(flat * SCALE), -LIMIT, LIMIT).astype(np.int64)
    return whole.reshape(len(lengths), PARTS, width)


def _encode(books: list[np.ndarray], parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    trees = [build(np.arange(len(book)), book) for book in books]
    found = [search(tree, parts[:, i]) for i, tree in enumerate(trees)]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _slices(batches, column: str):
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            piece = batch.slice(start, BATCH)
            yield piece, piece.column(column)


def train(vectors: DataFrame, width: int, id_column: str = "vec_id", column: str = "embedding") -> list[np.ndarray]:
    """One codebook per part, from the vectors with the least ids, improved for ``ROUNDS`` rounds."""
    first = vectors.select(column).orderBy(id_column, column).limit(ENTRIES).toArrow().column(column).combine_chunks()
    start = whole_parts(first, width)
    books = [start[:, i].copy() for i in range(PARTS)]
    for _ in range(ROUNDS):
        known = books

        def totals(batches):
            sums = np.zeros((PARTS, len(known[0]), width), np.int64)
            counts = np.zeros((PARTS, len(known[0])), np.int64)
            for _, part in _slices(batches, column):
                parts = whole_parts(part, width)
                codes, _ = _encode(known, parts)
                for i in range(PARTS):
                    np.add.at(sums[i], codes[:, i], parts[:, i])
                    np.add.at(counts[i], codes[:, i], 1)
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
                 pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

        partial = vectors.select(column).mapInArrow(totals, "part int, entry int, n long, sums array<long>")
        summed = partial.groupBy("part", "entry").agg(
            F.sum("n").alias("n"), *(F.sum(F.col("sums")[j]).alias(f"s{j}") for j in range(width)))
        books = [book.copy() for book in known]
        for part, entry, n, *sums in summed.collect():
            books[part][entry] = np.array(sums, np.int64) // n
    return books


def compress(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding",
             keep: tuple[str, ...] = ()) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all usable vectors, and the codebooks that turn them back into vectors.

    The table has ``id_column``, the columns in ``keep``, ``codes`` (an entry number per part) and
    ``error`` (the squared distance to the entries, in units of 1 / ``SCALE``). Vectors that are
    missing or have missing or non-finite components are left out. Where lengths differ, or can't
    be cut into equal parts, vectors are read as if zeros followed. Components are limited to 32768
    on either side. Repeated ids are encoded each. An empty table gives no rows and empty codebooks.
    """
    known = usable_vectors(vectors).select(id_column, column, *keep)
    longest = known.agg(F.max(F.size(column))).first()[0] or 0
    width = max(1, -(-longest // PARTS))
    books = train(known, width, id_column, column)
    kept = [known.schema[c] for c in (id_column, *keep)]

    def encode(batches):
        for rows, part in _slices(batches, column):
            codes, errors = _encode(books, whole_parts(part, width))
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(f.name) for f in kept), pa.array(list(codes), pa.list_(pa.int64())),
                 pa.array(errors.sum(axis=1))], [*(f.name for f in kept), "codes", "error"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "codes array<long>", "error long"])
    return known.mapInArrow(encode, schema), books


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's code in hexadecimal, its error, and the error summed over equal labels."""
    codes, books = compress(read_table(spark, tables_dir, "embeddings"), keep=("label",))
    codes = staged(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    entries = ",".join(str(x) for book in books for x in book.ravel())
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"))
