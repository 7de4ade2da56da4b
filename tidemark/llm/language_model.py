"""Score texts with a hidden Markov language model, beside a plain word-frequency score.

Latent states are trained by Baum-Welch: every pass over the training texts sums the expected
counts of its partitions. The scaled forward recursion then gives each text's exact likelihood.
Frequent words are symbols of their own; the others share symbols by their ending, and a word's
share within its symbol follows its count in the training texts.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import fold, id_and_text, read_table, staged, text_batches

STATES = 6
PASSES = 3
# Words with a symbol of their own, and symbols shared by the endings of all others.
FREQUENT = 1000
ENDINGS = 63
# Words whose counts every worker knows; the counts of the others are joined.
REMEMBERED = 100_000
END = FREQUENT + ENDINGS
SYMBOLS = END + 1
# Distinct words that a worker counts before it hands the counts on.
COUNTED = 300_000
# Tokens whose probabilities are held at a time.
HELD_TOKENS = 300_000


def ending(word: str) -> int:
    """The shared symbol of a word: its last two characters decide."""
    return FREQUENT + zlib.crc32(word[-2:].encode()) % ENDINGS


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all whole texts, capitals A-Z read as small letters."""
    def count(batches):
        seen = Counter()

        def rows():
            return pa.RecordBatch.from_arrays(
                [pa.array(seen.keys(), pa.binary()).cast(pa.string()),
                 pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in text_batches(batches):
            for text in batch.column("text").to_pylist():
                seen.update(text.lower().split())
                if len(seen) > COUNTED:
                    yield rows()
                    seen.clear()
        yield rows()

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def as_symbols(docs: DataFrame, known: dict[str, int]) -> DataFrame:
    """``doc_id, held_out, symbols``, sums over the remembered words, and the other words.

    ``known`` maps the remembered words to their counts, most frequent first.
    """
    place = {w.encode(): i for i, w in enumerate(known)}
    symbol = np.array([i if i < FREQUENT else ending(w) for i, w in enumerate(known)] + [0], np.int16)
    logs = np.log10(np.array([*known.values(), 0.5]) + 0.5)
    shared = spark_broadcast(docs, (place, symbol, logs))

    def run(batches):
        place, symbol, logs = shared.value
        for batch in text_batches(batches):
            out = []
            for text in batch.column("text").to_pylist():
                words = text.lower().split()
                at = np.fromiter((place.get(w, -1) for w in words), np.int64, len(words))
                symbols, logged = np.append(symbol[at], np.int16(END)), logs[at]
                rare = {}
                for i in np.flatnonzero(at < 0).tolist():
                    word = words[i].decode()
                    symbols[i] = ending(word)
                    rare[word] = rare.get(word, 0) + 1
                inside = at >= 0
                out.append((symbols.tolist(), float(logged[inside].sum()),
                            float(logged[at >= FREQUENT].sum()), int(inside.sum()),
                            [{"word": w, "n": n} for w, n in rare.items()]))
            columns = list(zip(*out))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"),
                 pa.array(columns[0], pa.list_(pa.int16())), *map(pa.array, columns[1:4]),
                 pa.array(columns[4], pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())])))],
                ["doc_id", "held_out", "symbols", "known_log", "shared_log", "n_known", "rare"])

    source = docs.withColumn("text", F.col("text").cast("binary"))
    return source.mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, "
        "symbols array<short>, known_log double, shared_log double, n_known long, "
        "rare array<struct<word:string,n:long>>")


def spark_broadcast(df: DataFrame, value):
    return df.sparkSession.sparkContext.broadcast(value)


class Model:
    """Start, transition and emission probabilities of the latent states."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = (x / x.sum(axis=-1, keepdims=True) for x in (start, move, emit))

    @classmethod
    def initial(cls, frequency: np.ndarray, seed: int = 5) -> Model:
        """States that last, and differ by chance around the overall frequencies."""
        random = np.random.default_rng(seed)
        return cls(np.ones(STATES), np.ones((STATES, STATES)) + 10 * STATES * np.eye(STATES),
                   frequency * np.exp(random.normal(size=(STATES, len(frequency)))))

    def forward(self, symbols: np.ndarray, lengths: np.ndarray):
        """State probabilities after each token, and each token's share of the likelihood.

        ``symbols`` holds one text per column. Probabilities are rescaled at every token, so
        no text is too long; behind a text's end the share is 1.
        """
        seen = self.emit.T[symbols]
        shares, states = np.ones(symbols.shape), np.zeros((*symbols.shape, len(self.start)))
        now = np.broadcast_to(self.start, seen[0].shape)
        for t in range(len(symbols)):
            now = (now if t == 0 else now @ self.move) * seen[t]
            total = now.sum(axis=1)
            shares[t], now = total, now / total[:, None]
            states[t] = now
        shares[np.arange(len(symbols))[:, None] >= lengths] = 1
        return seen, states, shares

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray):
        """Expected starts, transitions and emissions of the texts' latent states."""
        seen, states, shares = self.forward(symbols, lengths)
        inside = np.arange(len(symbols))[:, None] < lengths
        behind = np.ones_like(states)
        for t in range(len(symbols) - 2, -1, -1):
            onward = (seen[t + 1] * behind[t + 1] / shares[t + 1][:, None]) @ self.move.T
            behind[t] = np.where(inside[t + 1][:, None], onward, 1)
        weight = states * behind * inside[:, :, None]
        after = (seen * behind / shares[:, :, None] * inside[:, :, None])[1:]
        n = len(self.start)
        moves = self.move * (states[:-1].reshape(-1, n).T @ after.reshape(-1, n))
        flat = symbols.ravel()
        emits = np.stack([np.bincount(flat, weight[:, :, k].ravel(), self.emit.shape[1]) for k in range(n)])
        return weight[0].sum(axis=0), moves, emits


def _columns(sequences: list[np.ndarray]):
    """Texts of similar length side by side: their places, symbols and lengths."""
    order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
    while order:
        longest = len(sequences[order[-1]])
        chosen = order[-max(1, HELD_TOKENS // longest):]
        del order[-len(chosen):]
        lengths = np.array([len(sequences[i]) for i in chosen])
        symbols = np.zeros((longest, len(chosen)), np.int64)
        for c, i in enumerate(chosen):
            symbols[:lengths[c], c] = sequences[i]
        yield chosen, symbols, lengths


def _sequences(batch) -> list[np.ndarray]:
    return [x.values.to_numpy() for x in batch.column("symbols")]


def train(encoded: DataFrame, frequency: np.ndarray, passes: int = PASSES) -> Model:
    """Baum-Welch over all training texts; each partition returns its summed counts only."""
    model = Model.initial(frequency)
    for _ in range(passes):
        def count(batches, model=model):
            totals = [np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((STATES, SYMBOLS))]
            for batch in batches:
                for _, symbols, lengths in _columns(_sequences(batch)):
                    for total, part in zip(totals, model.expected_counts(symbols, lengths)):
                        total += part
            flat = np.concatenate([t.ravel() for t in totals])
            at = np.flatnonzero(flat)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], ["at", "n"])

        summed = np.full(STATES * (1 + STATES + SYMBOLS), 1e-3)
        for at, n in encoded.select("symbols").mapInArrow(count, "at long, n double") \
                .groupBy("at").agg(F.sum("n")).collect():
            summed[at] += n
        start, move, emit = np.split(summed, [STATES, STATES * (1 + STATES)])
        model = Model(start, move.reshape(STATES, STATES), emit.reshape(STATES, SYMBOLS))
    return model


def score(docs: DataFrame, held_out) -> DataFrame:
    """Scores of every whole text, learned from the texts where ``held_out`` is false.

    ``base_score`` and ``score`` are log10 probabilities under word frequencies and under the
    model; every text ends with an end token. A missing text is an empty one.
    """
    texts = id_and_text(docs).withColumn("held_out", held_out)
    training = texts.where(~F.col("held_out"))
    counts = staged(word_counts(training), "lm-counts")
    n_texts = training.count()
    top = counts.orderBy(F.desc("n"), "word").limit(REMEMBERED).collect()
    known = {r.word: r.n for r in top}
    frequent = [r.word for r in top[:FREQUENT]]

    # What the words that share a symbol count together, and how many they are.
    shared = np.zeros((2, SYMBOLS))
    group = F.crc32(F.right("word", F.lit(2))) % ENDINGS + FREQUENT
    for at, n, words in counts.groupBy(group).agg(F.sum("n"), F.count("n")).collect():
        shared[:, at] = n, words
    total, distinct = int(shared[0].sum()) + n_texts, int(shared[1].sum()) + (n_texts > 0)
    frequency = np.full(SYMBOLS, 0.5)
    for i, word in enumerate(frequent):
        shared[:, ending(word)] -= known[word], 1
        frequency[i] += known[word]
    frequency += shared[0]
    frequency[END] += n_texts
    within = np.log10(shared[0] + 0.5 * (shared[1] + 1))
    within[:FREQUENT] = within[END] = 0

    encoded = staged(as_symbols(texts, known), "lm-symbols")
    model = train(encoded.where(~F.col("held_out")), frequency)

    def likelihood(batches):
        for batch in batches:
            found, sequences = np.zeros(batch.num_rows), _sequences(batch)
            for chosen, symbols, lengths in _columns(sequences):
                found[chosen] = np.log10(model.forward(symbols, lengths)[2]).sum(axis=0)
            found -= [within[x].sum() for x in sequences]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(found), pa.array(list(map(len, sequences)), pa.int64())],
                [*batch.schema.names[1:], "likelihood", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = encoded.select("symbols", "doc_id", "held_out", "known_log", "shared_log", "n_known").mapInArrow(
        likelihood, f"doc_id {id_type}, held_out boolean, known_log double, shared_log double, "
        "n_known long, likelihood double, n_tokens long")
    rare = encoded.select("doc_id", F.inline("rare")).withColumnRenamed("n", "times").join(
        counts, "word", "left").groupBy("doc_id").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    end_log = float(np.log10(n_texts + 0.5))
    return scored.join(rare, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("known_log") + rare_log + end_log
         - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (F.col("likelihood") + F.col("shared_log") + rare_log).alias("score"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents; one fifth of them is held out of training."""
    return score(read_table(spark, tables_dir, "documents"), fold(F.col("doc_id")) == 1)
