"""Find secrets in texts: three known formats, and long strings that look random.

Two first-order Markov models of characters are trained, one on random strings and one on
ordinary words. A long string is taken as a secret when the log-likelihood ratio of the two
is high. The samples are labelled by the known formats: what they find is random, the words
of other texts are ordinary.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import fold, id_and_text, read_table, text_batches

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

# Natural-log evidence needed to call a string random: about one false alarm in a million
# ordinary long strings, were the models exact.
MIN_EVIDENCE = 14.0
# One document in so many lends its words to the model of ordinary strings.
ORDINARY_SHARE = 50

# Characters of the models: digits, capitals, small letters, and one class for the marks.
SYMBOLS = 63
_CODE = np.full(256, 62, np.int64)
_CODE[48:58] = np.arange(10)
_CODE[65:91] = np.arange(10, 36)
_CODE[97:123] = np.arange(36, 62)


def _pairs(value: str) -> np.ndarray:
    """Codes of the neighbouring character pairs of an ASCII string."""
    codes = _CODE[np.frombuffer(value.encode("ascii"), np.uint8)]
    return codes[:-1] * SYMBOLS + codes[1:]


def known_secrets(text: str) -> list[tuple[str, int, int, str]]:
    """``kind, start, end, value`` of the three known formats."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    return found


def _count_pairs(batches):
    """Partial counts of character pairs in known secrets and in ordinary words."""
    counts = np.zeros((2, SYMBOLS * SYMBOLS), np.int64)
    word = re.compile(r"(?<![^\W_])[A-Za-z0-9+/_=-]{2,}")
    for batch in text_batches(batches):
        for text, ordinary in zip(batch.column("text").to_pylist(),
                                  batch.column("ordinary").to_pylist()):
            secrets = known_secrets(text)
            for *_, value in secrets:
                if len(value) >= 12 and value.isascii():
                    np.add.at(counts[1], _pairs(value), 1)
            if ordinary and not secrets:
                joined = word.findall(text)
                if joined:
                    np.add.at(counts[0], np.concatenate([_pairs(w) for w in joined]), 1)
    label, pair = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(label), pa.array(pair), pa.array(counts[label, pair])], ["label", "pair", "n"])


def train(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every character pair, random against ordinary.

    All documents are searched for labelled random strings. The counts come back as one row
    per pair, at most ``2 * SYMBOLS ** 2``. Pairs without any count weigh nothing.
    """
    texts = id_and_text(docs).select(
        "text", (fold(F.col("doc_id"), ORDINARY_SHARE) == 0).alias("ordinary"))
    counted = texts.mapInArrow(_count_pairs, "label long, pair long, n long")
    counts = np.zeros((2, SYMBOLS * SYMBOLS))
    for label, pair, n in counted.groupBy("label", "pair").agg(F.sum("n")).collect():
        counts[label, pair] = n
    counts = counts.reshape(2, SYMBOLS, SYMBOLS)
    # Known secrets are few and partly hexadecimal only: half a count for every pair keeps
    # the letters that they lack possible in a random string.
    counts[1] += 0.5 + counts[1].sum() / SYMBOLS ** 2
    # After a character that ordinary words lack, any character is as likely as elsewhere.
    anywhere = counts[0].sum(axis=0) + 0.5
    counts[0] += SYMBOLS / 2 * anywhere / anywhere.sum()
    logs = np.log(counts / counts.sum(axis=2, keepdims=True))
    ratio = logs[1] - logs[0]
    # Marks join words in paths and names as they fill up random strings: no evidence.
    ratio[-1, :] = ratio[:, -1] = 0
    return ratio.ravel()


def find_secrets(text: str, ratio: np.ndarray) -> list[tuple[str, int, int]]:
    """Spans of known secrets, and of random strings that overlap none of them."""
    found = [x[:3] for x in known_secrets(text)]
    known = list(found)
    for m in LONG.finditer(text):
        if ratio[_pairs(m[0])].sum() >= MIN_EVIDENCE and not any(
                start < m.end() and m.start() < end for _, start, end in known):
            found.append(("random", *m.span()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _joined(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan(docs: DataFrame) -> DataFrame:
    """Secrets of every whole text; a missing text has none.

    Spans are ``kind:start:end`` in code points, the end exclusive, ordered by start and
    joined by commas. ``base_sha256`` digests those of the three known formats.
    """
    ratio = train(docs)

    def search(batches):
        for batch in text_batches(batches):
            rows = [find_secrets(t, ratio) for t in batch.column("text").to_pylist()]
            counts = [[sum(x[0] == kind for x in row) for row in rows] for kind in KINDS]
            base = [hashlib.sha256(_joined(x for x in row if x[0] != "random").encode())
                    .hexdigest() for row in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array(base, pa.string()), pa.array(map(_joined, rows), pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    source = id_and_text(docs)
    return source.mapInArrow(
        search, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_assign long, "
        "n_access long, n_hex long, n_random long, base_sha256 string, spans string"
    ).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; all rows and columns stay."""
    ratio = train(docs)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        def one(text):
            if text is None:
                return None
            out, at = [], 0
            for _, start, end in find_secrets(text, ratio):
                if end > at:
                    out += [text[at:start], mark] if start >= at else []
                    at = end
            return "".join([*out, text[at:]])
        return texts.map(one)

    out = docs.withColumn("text", clean("text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return scan(read_table(spark, tables_dir, "documents"))
