"""Nearest neighbours by multiprobe p-stable hashing.

Random projections, cut into cells, hash vectors so that near ones tend to share a cell. A
query visits the cells of each table in the order in which they are likely to hold its
neighbours, until they hold them with the wanted probability. What the tables return is merged
and ranked by exact distance. A query that finds too few vectors there, or whose last one is
farther away than the cells were chosen for, is compared with all vectors.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_table, staged

TABLES = 2
HASHES = 4
# Chance that a neighbour at the typical distance lies in a visited cell of some table.
TARGET_RECALL = 0.97
# Queries whose exact neighbours tell the typical distance.
SAMPLE_QUERIES = 64
# Vectors and queries that are compared at a time.
BLOCK_VECTORS = 50_000
BLOCK_QUERIES = 5_000
# Blocks of vectors at least when queries meet all of them, so that many tasks share the work.
SHARED_BLOCKS = 64


def usable(vector: str = "embedding") -> Column:
    """Whether a vector is present, finite in all components and not zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


def _nearest(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int):
    """The ``k`` nearest by exact distance, ties to the smaller id."""
    far = _distances(vectors, query)
    far[ids == query_id] = np.inf
    if len(far) > k:
        near = np.flatnonzero(far <= np.partition(far, k - 1)[k - 1])
    else:
        near = np.arange(len(far))
    near = near[np.isfinite(far[near])]
    order = near[np.lexsort((ids[near], far[near]))][:k]
    return ids[order], far[order]


def _typical_distance(vectors: DataFrame, queries: DataFrame, k: int) -> float:
    """Distance within which nine of ten sampled queries have their ``k`` nearest."""
    sample = [(r.vec_id, np.array(r.embedding)) for r in
              queries.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_QUERIES).collect()]

    def nearest(batches):
        for batch in batches:
            ids, rows = batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding"))
            found = [(q, float(d)) for q, v in sample for d in _nearest(ids, rows, q, v, k)[1]]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(found, columns=["q", "d"]).astype(
                {"q": "int64", "d": "float64"}), preserve_index=False)

    place = F.row_number().over(Window.partitionBy("q").orderBy("d"))
    last = vectors.mapInArrow(nearest, "q long, d double").withColumn("n", place).where(
        F.col("n") <= k).groupBy("q").agg(F.max("d").alias("d"))
    return last.agg(F.percentile("d", F.lit(0.9))).first()[0] or 1.0


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Cells:
    """The hash tables: projections cut into cells about as wide as neighbours are apart."""

    def __init__(self, size: int, distance: float, tables: int, hashes: int, seed: int):
        random = np.random.default_rng(seed)
        self.distance, self.width = distance, 2 * distance
        self.axes = random.normal(size=(tables, size, hashes))
        self.shifts = random.uniform(0, self.width, (tables, 1, hashes))

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Positions in units of cells, by table, vector and hash."""
        return (vectors @ self.axes + self.shifts) / self.width

    def visits(self, place: np.ndarray, chance: float) -> list[tuple[int, ...]]:
        """Cells around ``place``, likeliest first, that hold a neighbour with ``chance``.

        A neighbour's position is normally distributed around the query's. Cells are taken
        from a queue that starts at the likeliest one; each hands on its next likeliest
        neighbours.
        """
        spread, axes = self.distance / self.width, []
        for x in place:
            cells = range(math.floor(x) - 3, math.floor(x) + 4)
            edge = [0.5 * (1 + math.erf((c - x) / spread / math.sqrt(2))) for c in (*cells, cells[-1] + 1)]
            axes.append(sorted(((b - a, c) for c, a, b in zip(cells, edge, edge[1:])), reverse=True))
        start = (0,) * len(axes)
        queue, seen, out, held = [(-math.prod(a[0][0] for a in axes), start)], {start}, [], 0.0
        while queue and held < chance:
            likely, at = heapq.heappop(queue)
            held -= likely
            out.append(tuple(a[i][1] for a, i in zip(axes, at)))
            for n, i in enumerate(at):
                onward = (*at[:n], i + 1, *at[n + 1:])
                if i + 1 < len(axes[n]) and onward not in seen:
                    seen.add(onward)
                    heapq.heappush(queue, (-math.prod(a[j][0] for a, j in zip(axes, onward)), onward))
        return out


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = TABLES,
           hashes: int = HASHES, recall: float = TARGET_RECALL, seed: int = 11) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest vectors but itself.

    Both frames have ``vec_id, embedding``, all vectors of one length. Vectors that are not
    :func:`usable` take no part. Of equal vectors only the ``k + 1`` least ids can be in a
    result, so no more are compared. Vectors and queries meet in blocks of bounded size, which
    return the nearest of each block only.
    """
    def doubles(df: DataFrame) -> DataFrame:
        return df.where(usable()).select("vec_id", F.col("embedding").cast("array<double>"))

    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    vectors = staged(doubles(vectors).withColumn("copy", copy).where(F.col("copy") <= k + 1)
                     .drop("copy"), "neighbour-vectors")
    queries = staged(doubles(queries), "neighbour-queries")
    first = vectors.select(F.size("embedding")).first()
    size = first[0] if first else 1
    cells = Cells(size, _typical_distance(vectors, queries, k), tables, hashes, seed)
    per_table = 1 - (1 - recall) ** (1 / tables)
    vector_blocks = -(-vectors.count() // BLOCK_VECTORS) or 1
    query_blocks = -(-queries.count() // BLOCK_QUERIES) or 1

    def index(batches):
        for batch in batches:
            places = np.floor(cells.places(_matrix(batch.column("embedding")))).astype(int)
            for table, rows in enumerate(places):
                keys = pa.array([f"{table}:" + ",".join(map(str, r)) for r in rows.tolist()])
                yield pa.RecordBatch.from_arrays([keys, *batch.columns], ["cell", "vec_id", "embedding"])

    def probe(batches):
        for batch in batches:
            places = cells.places(_matrix(batch.column("embedding")))
            for table, rows in enumerate(places):
                visits = [cells.visits(r, per_table) for r in rows]
                keys = [f"{table}:" + ",".join(map(str, c)) for row in visits for c in row]
                again = batch.take(pa.array(np.repeat(np.arange(len(rows)), list(map(len, visits)))))
                yield pa.RecordBatch.from_arrays([pa.array(keys), *again.columns], ["cell", "vec_id", "embedding"])

    def compare(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(asked):
            ids, rows = found["vec_id"].to_numpy(), np.stack(found["embedding"])
            for query_id, query in zip(asked["vec_id"], asked["embedding"]):
                near, far = _nearest(ids, rows, query_id, query, k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": near, "score": far}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    schema = "cell string, vec_id long, embedding array<double>"

    def blocks(own: str, own_blocks: int, other: str, other_blocks: int):
        """A block of its own for each row, and a copy for every block of the other side."""
        return lambda df: df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks))) \
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))

    def nearest(found: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
        near = found.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
            compare, "query_id long, vec_id long, score double")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        return near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).select(
            "query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)

    indexed = vectors.mapInArrow(index, schema).transform(
        blocks("vector_block", vector_blocks, "query_block", query_blocks))
    probed = queries.mapInArrow(probe, schema).transform(
        blocks("query_block", query_blocks, "vector_block", vector_blocks))
    near = staged(nearest(indexed, probed, ["cell", "vector_block", "query_block"]), "neighbour-found")

    settled = near.where((F.col("rank") == k) & (F.col("score") <= cells.distance)).select("query_id")
    open_queries = staged(queries.join(settled, queries["vec_id"] == settled["query_id"], "left_anti"),
                          "neighbour-open")
    n_open = open_queries.count()
    if not n_open:
        return near
    vector_blocks, query_blocks = max(vector_blocks, SHARED_BLOCKS), -(-n_open // BLOCK_QUERIES)
    exact = nearest(
        vectors.transform(blocks("vector_block", vector_blocks, "query_block", query_blocks)),
        open_queries.transform(blocks("query_block", query_blocks, "vector_block", vector_blocks)),
        ["vector_block", "query_block"])
    return near.join(settled, "query_id", "left_semi").union(exact)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return search(vectors, vectors.where("vec_id % 100 = 0"))
