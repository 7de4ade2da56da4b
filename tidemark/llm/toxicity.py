"""Score texts for toxicity by multiple-instance learning.

Only whole documents are labelled, yet a few sentences make a document toxic. Every sentence
gets a logistic score from its words and word beginnings; a document is toxic unless all its
sentences are harmless (noisy-or). Fitting the document labels through that rule teaches the
sentence scores, which then locate the offending sentences.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidemark.llm.corpus import fold, id_and_text, read_table, staged, text_batches

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")

# The classifier is fitted on about this many labelled documents, chosen by a hash of the id.
SAMPLE_DOCUMENTS = 12_000
# Features kept: those that tell toxic from clean documents best.
MAX_FEATURES = 4_000
# Beginnings of words that count as features beside the whole word.
STEMS = (4, 5)


def features(sentence: str) -> set[str]:
    """The lower-case words of a sentence, and the beginnings of its longer words."""
    words = set(WORD.findall(sentence.lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


def _feature_counts(batches):
    """Partial document counts of every feature, in toxic and in clean documents."""
    for batch in text_batches(batches):
        seen = (Counter(), Counter())
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            seen[toxic].update(features(text))
        names = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([seen[1][x] for x in names], pa.int64()),
             pa.array([seen[0][x] for x in names], pa.int64())], ["feature", "toxic", "clean"])


def _instances(known: dict[str, int]):
    """Every document's label and its sentences as lists of known features."""
    def gather(batches):
        for batch in text_batches(batches):
            rows = [[x for s in SENTENCE.findall(t)
                     if (x := sorted(known[f] for f in features(s) if f in known))]
                    for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(rows, pa.list_(pa.list_(pa.int32())))],
                ["toxic", "sentences"])
    return gather


def fit(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS, steps: int = 400) -> dict[str, float]:
    """Weights of the features, under ``""`` the intercept of a sentence.

    ``labelled`` has ``doc_id, text, toxic``. No label at all gives a model that finds
    nothing.
    """
    total = labelled.count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * min(1, sample / max(total, 1)))
    chosen = staged(labelled.where(share).select("text", F.col("toxic").cast("int")), "toxic-sample")
    sizes = {r.toxic: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return {"": -20.0}
    counts = chosen.mapInArrow(_feature_counts, "feature string, toxic long, clean long").groupBy(
        "feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log(((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("clean") + 0.5) / (n_clean + 1)))
    best = counts.where("toxic >= 2 OR clean >= 20").orderBy(
        (F.abs(odds) * F.sqrt("toxic")).desc(), "feature").limit(MAX_FEATURES).collect()
    names = [r.feature for r in best if r.toxic]
    known = {name: i for i, name in enumerate(names)}
    documents = chosen.mapInArrow(
        _instances(known), "toxic int, sentences array<array<int>>").collect()
    return _noisy_or_fit(names, [(r.toxic, r.sentences) for r in documents], steps)


def _noisy_or_fit(names: list[str], documents: list, steps: int) -> dict[str, float]:
    """Maximise the likelihood of the document labels by gradient steps on all documents."""
    labels = np.array([toxic for toxic, _ in documents], float)
    doc = np.array([d for d, (_, rows) in enumerate(documents) for _ in rows], int)
    row = np.array([r for r, x in enumerate(s for _, rows in documents for s in rows) for _ in x], int)
    col = np.array([f for _, rows in documents for s in rows for f in s], int)
    weights, bias = np.zeros(len(names)), -3.0
    m, v = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):
        z = np.bincount(row, weights[col], len(doc)) + bias
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        harmless = np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), len(labels)) - 1e-3
        # d(log-likelihood)/dz: a toxic document credits the sentences that explain it.
        toxic = 1 - np.exp(harmless)
        pull = np.where(labels == 1, np.exp(harmless) / toxic, -1.0)[doc] * p
        gradient = np.append(np.bincount(col, pull[row], len(names)) - 0.05 * weights, pull.sum())
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        move = 0.1 * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights + move[:-1], bias + move[-1]
    return {"": float(bias)} | {n: float(w) for n, w in zip(names, weights) if abs(w) > 1e-3}


def sentence_scores(text: str, model: dict[str, float]) -> list[tuple[float, int, int]]:
    """``score, start, end`` of the sentences with known features; others score 0."""
    out = []
    for m in SENTENCE.finditer(text):
        known = [model[f] for f in features(m[0]) if f in model]
        if known:
            out.append((1 / (1 + np.exp(-min(30.0, max(-30.0, model[""] + sum(known))))), *m.span()))
    return out


def _any_of(sentences: list[tuple[float, int, int]]) -> float:
    """The noisy-or of sentence scores."""
    return 1 - math.prod(1 - p for p, *_ in sentences)


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score under one half, all columns kept; a missing text stays."""
    model = fit(labelled_documents(docs, labels))

    @F.pandas_udf(DoubleType())
    def toxicity(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _any_of(sentence_scores(t or "", model))).astype(float)

    return docs.where(toxicity(F.col("text")) < 0.5)


def score(docs: DataFrame, model: dict[str, float]) -> DataFrame:
    """``doc_id, score, worst_start, worst_end, n_offending`` of every whole text.

    The worst sentence is given in code points, null if no sentence has a known word. A
    missing or empty text scores 0.
    """
    def search(batches):
        for batch in text_batches(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                found = sentence_scores(text, model)
                worst = max(found, default=(0, None, None), key=lambda x: x[0])
                rows.append((_any_of(found), *worst[1:], sum(x[0] >= 0.5 for x in found)))
            scores, starts, ends, n = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(starts, pa.int64()),
                 pa.array(ends, pa.int64()), pa.array(n, pa.int64())],
                ["doc_id", "score", "worst_start", "worst_end", "n_offending"])

    source = id_and_text(docs)
    return source.mapInArrow(
        search, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double, "
        "worst_start long, worst_end long, n_offending long")


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a toxicity label outside the held-out fold."""
    marks = labels.where("toxic IS NOT NULL").where(fold(F.col("doc_id")) != 0).select("doc_id", "toxic")
    return id_and_text(docs).join(marks, "doc_id")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(labelled_documents(docs, read_table(spark, tables_dir, "labels")))
    return score(docs, model).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "worst_start", "worst_end", "n_offending")
