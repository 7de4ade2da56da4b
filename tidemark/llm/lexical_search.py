"""Ranked search for the documents that share the most telling words with each item.

Only the items' words matter, so each document is first reduced to its counts of those. Scores then
come from dense matrix products: a tile of items, as word weights, times a tile of documents, as
word impacts, over the words that both tiles have. Weights and impacts are whole numbers, and no more
words are summed in one product than keep the sums below 2^53, where doubles are still exact.

Items are handled in groups with a bounded number of words, so what is sent to the executors stays
bounded as well, whatever the number of items.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_table, staged, text_batches

# Everything but ASCII characters that are neither letters nor digits.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TOP = 50

# Weight of a document's length in its impacts, in percent.
LENGTH_PERCENT = 50
# Words of all items that one pass over the documents looks for.
WORDS_PER_PASS = 200_000
# Items and documents in a tile.
ITEM_TILE = 64
DOCUMENT_TILE = 2048
# Words in a tile: the matrices stay small, and the sums exact.
WORD_TILE = 2048
EXACT = 1 << 53


def terms(text: str) -> list[str]:
    return TERM.findall(text.translate(LOWER))


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id, terms``: the different terms of each item. Rows with the same id are one item."""
    def split(batches):
        for batch in text_batches(batches):
            found = [sorted(set(terms(t or ""))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(found, pa.list_(pa.string()))],
                                             ["item_id", "terms"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(split, f"item_id {kind}, terms array<string>") \
        .select("item_id", F.explode("terms").alias("term")).groupBy("item_id") \
        .agg(F.array_sort(F.collect_set("term")).alias("terms"))


def term_counts(docs: DataFrame, words: dict[str, int]) -> DataFrame:
    """``doc_id, n, words, counts``: each document's number of terms, and its counts of ``words``."""
    def count(batches):
        for batch in text_batches(batches):
            lengths, numbers, counts = [], [], []
            for text in batch.column("text").to_pylist():
                found = terms(text or "")
                wanted = Counter(words[t] for t in found if t in words)
                lengths.append(len(found))
                numbers.append(list(wanted))
                counts.append(list(wanted.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(numbers, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "words", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n long, words array<int>, counts array<long>")


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores above 0, equal ones by ascending id."""
    if len(scores) > k:
        worst = np.partition(scores, -k)[-k]
        places = np.flatnonzero((scores >= worst) & (scores > 0))
    else:
        places = np.flatnonzero(scores > 0)
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def tile_scores(weights: np.ndarray, row: np.ndarray, place: np.ndarray, impact: np.ndarray,
                documents: int) -> np.ndarray:
    """Exact scores, items x documents.

    ``weights`` holds items x words. Word ``row[i]`` has ``impact[i]`` in document ``place[i]``.
    """
    largest = int(weights.max(initial=0)) * int(impact.max(initial=0))
    step = max(1, min(WORD_TILE, EXACT // max(1, largest)))
    scores = np.zeros((len(weights), documents), np.int64)
    for start in range(0, weights.shape[1], step):
        here = (row >= start) & (row < start + step)
        impacts = np.zeros((min(step, weights.shape[1] - start), documents))
        impacts[row[here] - start, place[here]] = impact[here]
        scores += (weights[:, start:start + step] @ impacts).astype(np.int64)
    return scores


def _document_tiles(batches, total_docs: int, total_terms: int) -> Iterator[tuple]:
    """Ids, and every occurring word's document place, number and impact, per tile of documents."""
    for batch in batches:
        for start in range(0, batch.num_rows, DOCUMENT_TILE):
            rows = batch.slice(start, DOCUMENT_TILE)
            lists = rows.column("words")
            place = np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            # Python's whole numbers, as lengths times totals may exceed 64 bits.
            norm = np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * n * total_docs // total_terms
                             for n in rows.column("n").to_pylist()], np.int64)
            count = rows.column("counts").flatten().to_numpy()
            impact = (1_000_000_000 * count) // (1000 * count + 20 * norm[place])
            yield rows.column("doc_id").to_numpy(zero_copy_only=False), place, lists.flatten().to_numpy(), impact


def search(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: each item's ``k`` best documents.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns do not
    matter. Missing and empty texts have no terms and are never found; items without terms, or whose
    terms occur nowhere, get no rows. Rows of ``items`` with the same id, or with none, are one item.
    Rows of ``docs`` that repeat an id are documents of their own. Documents without an id are searched
    by the others' rules but not returned.
    """
    wanted = staged(item_terms(items), "search-items")
    size = wanted.agg(F.sum(F.size("terms"))).first()[0] or 0
    passes = max(1, math.ceil(size / WORDS_PER_PASS))
    found = [_search_pass(docs, wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == p), k)
             for p in range(passes)]
    return reduce(DataFrame.unionByName, found)


def _search_pass(docs: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """The search for items whose words are few enough to be sent to every task."""
    rows = wanted.orderBy("item_id").collect()
    words = {t: n for n, t in enumerate(sorted({t for r in rows for t in r.terms}))}
    counts = staged(term_counts(docs, words), "search-counts")
    total_docs, total_terms = counts.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    frequency = dict(counts.select(F.explode("words").alias("word")).groupBy("word").count().collect())
    weight = np.zeros(len(words))
    for word, df in frequency.items():
        weight[word] = math.floor(1000 * math.log((2 * total_docs + 2) / (2 * df + 1)))
    tiles = []
    for start in range(0, len(rows), ITEM_TILE):
        members = [np.array([words[t] for t in r.terms if words[t] in frequency], np.int64)
                   for r in rows[start:start + ITEM_TILE]]
        vocabulary = np.unique(np.concatenate(members))
        matrix = np.zeros((len(members), len(vocabulary)))
        for i, own in enumerate(members):
            matrix[i, np.searchsorted(vocabulary, own)] = weight[own]
        tiles.append((start, vocabulary, matrix))

    def rank(batches):
        top = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(rows)
        for ids, place, word, impact in _document_tiles(batches, total_docs, total_terms):
            for start, vocabulary, matrix in tiles:
                at = np.searchsorted(vocabulary, word)
                shared = at < len(vocabulary)
                shared[shared] = vocabulary[at[shared]] == word[shared]
                used, row = np.unique(at[shared], return_inverse=True)
                if not len(used):
                    continue
                tile = tile_scores(matrix[:, used], row, place[shared], impact[shared], len(ids))
                for i, scores in enumerate(tile, start=start):
                    new = best(scores, ids, k)
                    both = np.concatenate([top[i][0], scores[new]]), np.concatenate([top[i][1], ids[new]])
                    keep = best(*both, k)
                    top[i] = both[0][keep], both[1][keep]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(rows)), [len(t[0]) for t in top]), pa.int32()),
             pa.array(np.concatenate([np.empty(0, np.int64), *(t[1] for t in top)])),
             pa.array(np.concatenate([np.empty(0, np.int64), *(t[0] for t in top)]))], ["item", "doc_id", "score"])

    candidates = counts.where("size(words) > 0 AND doc_id IS NOT NULL").mapInArrow(rank, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("doc_id"))
    ids = wanted.sparkSession.createDataFrame([(n, r.item_id) for n, r in enumerate(rows)], "item int, item_id long")
    return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .join(ids, "item").select("item_id", "rank", "doc_id", "score")


def rank_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that are closest in wording to each benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
