"""Encode whole texts with a trained byte-pair tokenizer, and decode the ids again.

White space always separates tokens, so each distinct word is encoded once and looked up
afterwards. Text that nothing splits, such as a sequence of a million letters, is encoded by
tree concatenation: its leaves are encoded in parallel, and wherever two parts meet, a growing
window around the join is encoded anew until it agrees with both sides.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
import struct
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.corpus import id_and_text, read_table, text_batches

VOCABULARY = "word_bpe_49k.json"
# Unsplit text over this many bytes is encoded in leaves of the given size.
LONG_BYTES = 4096
LEAF_BYTES = 1024
# Words remembered by a worker before it starts afresh; the answers don't depend on it.
CACHE_WORDS = 600_000

# Latin words skip the library's normaliser: lower-casing is all that it would do to them.
_LATIN = [chr(c) for c in (*range(0x21, 0x7f), *range(0xa1, 0x180))]
PLAIN = re.compile("[" + re.escape("".join(_LATIN)) + "]+")
_LETTERS = "".join(c for c in _LATIN if unicodedata.category(c)[0] == "L")
_NUMBERS = re.escape("".join(c for c in _LATIN if unicodedata.category(c)[0] == "N"))
SPLIT = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_LETTERS}{_NUMBERS}]+")
# Byte-level vocabularies write a printable byte as itself and the others from U+0100 on.
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_NAMES = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _SHOWN)}


class _Remembered(dict):
    """Answers of a function, each computed once."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        self[key] = value = self.compute(key)
        return value


class Codec:
    """A tokenizer that gives the same ids as its library, word by word."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.model = self.tokenizer.model
        self.merges = Tokenizer(self.model)  # neither normalises nor splits
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.names = [b""] * (max(vocabulary.values()) + 1)
        self.sizes = np.zeros(len(self.names), np.int64)
        for name, i in vocabulary.items():
            self.names[i] = name.encode()
            self.sizes[i] = len(name.removesuffix("</w>"))
        self.words = _Remembered(lambda word: self._word(word.decode()))
        self.pieces = _Remembered(self._piece)

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a whole UTF-8 text, without special tokens around it."""
        known = self.words
        if len(known) > CACHE_WORDS:
            known.clear()
            self.pieces.clear()
        return np.frombuffer(b"".join([known[w] for w in text.split()]), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of token names that the library's own decoding gives."""
        names = self.names
        return b" ".join([names[i] for i in ids.tolist()])

    def _word(self, word: str) -> bytes:
        if PLAIN.fullmatch(word) and "<|" not in word:
            pieces = SPLIT.findall(word.lower())
            if not word.isascii():
                pieces = [p.encode().decode("latin-1").translate(BYTE_NAMES) for p in pieces]
            return b"".join([self.pieces[p] for p in pieces])
        out = []
        for part in self.at_special.split(word):
            if part in self.special:
                out.append(np.array([self.special[part]], "<u4").tobytes())
            elif part:
                text = self.tokenizer.normalizer.normalize_str(part)
                pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
                out += [self.pieces[p] for p, _ in pieces]
        return b"".join(out)

    def _piece(self, piece: str) -> bytes:
        if len(piece) > LONG_BYTES:
            return self.concatenate(piece).astype("<u4").tobytes()
        ids = [t.id for t in self.model.tokenize(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def concatenate(self, piece: str, leaf: int = LEAF_BYTES) -> np.ndarray:
        """Ids of unsplit text, from its leaves upwards."""
        cuts = [*range(0, len(piece), leaf), len(piece)]
        leaves = self.merges.encode_batch([piece[a:b] for a, b in zip(cuts, cuts[1:])])
        parts = [(a, np.array(x.ids, np.int64)) for a, x in zip(cuts, leaves)]
        while len(parts) > 1:
            joined = [(left[0], self._join(piece, left, right))
                      for left, right in zip(parts[::2], parts[1::2])]
            parts = joined + parts[len(joined) * 2:]
        return parts[0][1]

    def _join(self, piece: str, left: tuple, right: tuple) -> np.ndarray:
        """Ids of two neighbouring parts together.

        Every pair of neighbours in the result occurs in a correct encoding of its
        surroundings, which makes the whole encoding correct. The token that ends a part or a
        window bears the mark of a word's end; it agrees only where both end there.
        """
        (a, left_ids), (b, right_ids) = left, right
        left_at = a + np.cumsum(self.sizes[left_ids]) - self.sizes[left_ids]
        right_at = b + np.cumsum(self.sizes[right_ids]) - self.sizes[right_ids]
        end = int(right_at[-1] + self.sizes[right_ids[-1]])
        width = 8
        while True:
            first, last = max(0, len(left_ids) - width), min(len(right_ids), width)
            start = int(left_at[first])
            stop = end if last == len(right_ids) else int(right_at[last])
            window = np.array(self.merges.encode(piece[start:stop]).ids, np.int64)
            at = start + np.cumsum(self.sizes[window]) - self.sizes[window]
            known = dict(zip(left_at[first:].tolist(), left_ids[first:].tolist()))
            ahead = dict(zip(right_at[:last].tolist(), right_ids[:last].tolist()))
            agreed = [i for i, x in enumerate(zip(at.tolist(), window.tolist())) if known.get(x[0]) == x[1]]
            meets = [i for i, x in enumerate(zip(at.tolist(), window.tolist())) if ahead.get(x[0]) == x[1]]
            if (agreed or first == 0) and (meets or last == len(right_ids)):
                low = agreed[0] if first else 0
                high = meets[-1] if last < len(right_ids) else len(window)
                head = left_ids[:np.searchsorted(left_at, at[low])] if first else left_ids[:0]
                tail = right_ids[np.searchsorted(right_at, at[high]):] if high < len(window) else right_ids[:0]
                return np.concatenate([head, window[low:high], tail])
            width *= 2


@functools.lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    """One codec per worker process, so its remembered words outlast a task."""
    return Codec(definition)


def definition(path: str | None = None) -> str:
    """The tokenizer's definition; its file is read on the driver only."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, ids`` of every whole text; a missing or empty text has no ids."""
    model = definition(path)

    def run(batches):
        for batch in text_batches(batches):
            rows = [codec(model).encode(t) for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            ids = pa.array(np.concatenate(rows).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, ids)], ["doc_id", "ids"])

    source = _bytes(docs)
    return source.mapInArrow(run, f"doc_id {_id_type(source)}, ids array<int>")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; missing ids give an empty text."""
    model = definition(path)

    def run(batches):
        for batch in batches:
            texts = [codec(model).decode(np.array(ids or [], np.int64)).decode()
                     for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {_id_type(encoded)}, text string")


def digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them.

    Both directions run in one pass, so the ids of a large corpus need not be kept.
    """
    model = definition(path)

    def run(batches):
        tokens = codec(model)
        for batch in text_batches(batches):
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column("text").to_pylist():
                ids = tokens.encode(text)
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(ids.tobytes()).hexdigest())
                text_digests.append(hashlib.sha256(tokens.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests),
                 pa.array(text_digests)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    source = _bytes(docs)
    return source.mapInArrow(run, f"doc_id {_id_type(source)}, n_tokens long, ids_sha256 string, "
                                  "decoded_sha256 string")


def _bytes(docs: DataFrame) -> DataFrame:
    return id_and_text(docs).withColumn("text", F.col("text").cast("binary"))


def _id_type(df: DataFrame) -> str:
    return df.schema["doc_id"].dataType.simpleString()


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents."""
    return digests(read_table(spark, tables_dir, "documents"))
