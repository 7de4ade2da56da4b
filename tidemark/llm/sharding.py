"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. They start in random shards, and in every round each moves
to the shard where most of its linked documents are, as far as that shard's quota allows. Documents
without links then fill the shards up, so that the numbers of documents differ by one at most.

Linked documents are counted first: those of one text that start in the same cohort stay together,
so a text that a third of all rows share takes part in the rounds as a few rows. Texts themselves
are read once for their hash, size and checksum and are never shuffled unless asked for.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_table
from tidemark.operators.ranking import global_positions
from tidemark.session import checkpoint_root

SHARDS = 8
# Cohorts in which the documents of one text move.
COHORTS = 64
# Part by which linked documents may overfill a shard between rounds.
SLACK = 0.05
MAX_ROUNDS = 12
# A text with more than this part of a shard's documents may be split.
LARGE = 0.1


def _at(values: list, index: Column) -> Column:
    """The value that a driver-side list of one number per shard has at ``index``."""
    return F.element_at(F.array(*(F.lit(v) for v in values)), index + 1)


def _per_shard(frame: DataFrame, shards: int, *columns: str) -> list[list[int]]:
    """Sums by ``shard``, one list per column; this reads as many rows as there are shards."""
    sums = {r["shard"]: r for r in frame.groupBy("shard").agg(*(F.sum(c).alias(c) for c in columns)).collect()}
    return [[sums[s][c] if s in sums else 0 for s in range(shards)] for c in columns]


def propagate(cohorts: DataFrame, total: int, shards: int) -> DataFrame:
    """``cohorts`` with the ``shard`` in which balanced label propagation leaves each.

    They have ``link`` (what links their documents), ``cohort``, ``n`` (documents) and ``linked`` (all
    documents with this link). ``total`` counts all documents, unlinked ones included.
    """
    state = cohorts.withColumn("shard", F.pmod(F.xxhash64("link", "cohort"), F.lit(shards)).cast("int")) \
        .checkpoint()
    limit = (1 + SLACK) * total / shards
    for turn in range(MAX_ROUNDS):
        load, = _per_shard(state, shards, "n")
        beside = F.sum("n").over(Window.partitionBy("link", "shard"))
        votes = state.withColumn("beside", beside)
        best = votes.where(_at(load, F.col("shard")) < limit).groupBy("link").agg(
            F.max(F.struct("beside", F.xxhash64("link", "shard").alias("tie"), "shard")).alias("best"))
        wishes = votes.join(best, "link", "left").withColumn("target", F.when(
            F.col("best.beside") >= F.col("beside"), F.col("best.shard")).otherwise(F.col("shard")))
        moving = wishes.where("target <> shard").selectExpr(
            "stack(2, target, n, 0L, shard, 0L, n) AS (shard, arriving, leaving)")
        arriving, leaving = _per_shard(moving, shards, "arriving", "leaving")
        if not any(arriving):
            break
        chance = [max(0.0, min(1.0, (limit - load[s] + leaving[s]) / max(1, arriving[s]))) for s in range(shards)]
        # Linked documents draw one lot together, unless they are too many to move at once.
        together = F.when(F.col("linked") > LARGE * total / shards, F.col("cohort")).otherwise(-1)
        lot = F.pmod(F.xxhash64("link", together, F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        state = wishes.withColumn("shard", F.when(lot < _at(chance, F.col("target")), F.col("target"))
                                  .otherwise(F.col("shard"))).select(*state.columns).checkpoint()
    return state


def place(docs: DataFrame, shards: int = SHARDS, carry: list[str] | None = None) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``: every row's shard and its place there, from 0.

    ``size`` is the text's UTF-8 length plus one. Rows without a text are linked with each other, as
    those with an empty one are. Rows may repeat or lack their ``doc_id``; each gets its own place.
    Shards differ by one row at most, also where one text has more rows than a shard holds; such a text
    is spread over as few shards as the rounds manage. An empty table gives no rows. The columns named
    in ``carry`` come along in the struct ``document``, which sends them through the sort.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64("text").alias("link"), F.pmod(F.xxhash64("doc_id"), F.lit(COHORTS)).cast("int").alias("cohort"),
        *([F.struct(*carry).alias("document")] if carry else []))
    cohorts = rows.groupBy("link", "cohort").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("linked", F.sum("n").over(Window.partitionBy("link"))).checkpoint()
    total = cohorts.agg(F.sum("n")).first()[0] or 0
    state = propagate(cohorts.where("linked > 1"), total, shards)

    held, = _per_shard(state, shards, "n")
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    kept = [min(h, q) for h, q in zip(held, quota)]
    before = [0, *accumulate(held)]
    spilled = [0, *accumulate(h - k for h, k in zip(held, kept))]
    filled = [0, *accumulate(q - k for q, k in zip(quota, kept))]

    # Linked rows come first, shard by shard and text by text. What exceeds a quota is the end of a
    # shard's run, so it cuts few texts; it fills the gaps of other shards before the unlinked rows do.
    placed = global_positions(rows.join(state.select("link", "cohort", "shard"), ["link", "cohort"], "left"),
                              [F.col("shard").asc_nulls_last(), F.asc("link"), F.asc("doc_id")], "position")
    own, rank = F.col("shard"), F.col("position") - _at(before, F.col("shard"))
    stays = own.isNotNull() & (rank < _at(quota, own))
    queue = F.when(own.isNull(), F.col("position") - before[-1] + spilled[-1]) \
        .otherwise(_at(spilled, own) + rank - _at(quota, own))
    placed = placed.withColumns({"stays": stays, "rank": rank, "queue": queue}).withColumn(
        "gap", F.size(F.filter(F.array(*(F.lit(end) for end in filled[1:])), lambda end: end <= F.col("queue"))))
    return placed.select(
        "doc_id", "size", "text_crc32", F.when(F.col("stays"), own).otherwise(F.col("gap")).cast("int").alias("shard"),
        F.when(F.col("stays"), F.col("rank"))
        .otherwise(_at(kept, F.col("gap")) + F.col("queue") - _at(filled, F.col("gap"))).cast("long").alias("slot"),
        *(["document"] if carry else []))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard, with equal numbers of documents in each."""
    return place(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
