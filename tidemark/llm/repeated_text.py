"""Remove byte strings that occur more than once in a corpus.

Two equal strings of ``MIN_BYTES`` bytes share a place of a difference cover, wherever they stand:
both have a sampled place at the same distance from their start. So the beginnings of the sampled
suffixes are compared first, and only strings around a sampled suffix that ties with another are
compared in full. Strings are compared by two independent hashes: one deals them out to buckets, which are
sorted one at a time in bounded memory, and the other is the key in the bucket.

Texts are packed into pieces. A piece sends each different key once, without saying where it stands,
and gets back one bit that tells whether another piece has it too. So a string that a third of all
texts share is a few keys, and a key costs eight bytes instead of a row. Whole texts that occur
more than once are found by their digest; only one of each is packed.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import id_and_text, read_table, staged, text_batches

MIN_BYTES = 400
COVER_ORDER = 2
PIECE_BYTES = 256 << 10
# Text whose keys one bucket holds, and buckets at least.
BUCKET_BYTES = 8 << 20
MIN_BUCKETS = 16
# Tables up to this size are broadcast to the texts or pieces; for larger ones both sides are shuffled.
BROADCAST_BYTES = 64 << 20
# What a row of the table of copied texts takes at most.
COPIES_ROW_BYTES = 128


def difference_cover(order: int = COVER_ORDER) -> tuple[int, np.ndarray]:
    """A period and residues such that any two positions, moved on by the same distance below
    the period, both fall on residues. The steps between the residues follow Colbourn and Ling."""
    r = order
    steps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    return 24 * r * r + 36 * r + 13, np.array([0, *accumulate(steps)])


PERIOD, RESIDUES = difference_cover()
# What a sampled suffix shares at least with that of an equal string, in whole words of eight bytes.
TIE_BYTES = (MIN_BYTES - PERIOD + 1) // 8 * 8

# Odd multipliers that mix the hashes of two neighbouring strings into one; each row is a hash of its own.
_MIX = ((0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9), (0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F))


def _join(left: np.ndarray, right: np.ndarray, mix: tuple[int, int]) -> np.ndarray:
    """Hashes of strings from those of their two parts."""
    out = left * np.uint64(mix[0])
    out ^= right
    out *= np.uint64(mix[1])
    out ^= out >> np.uint64(31)
    return out


class Piece:
    """Texts behind each other."""

    def __init__(self, text: bytes, sizes: np.ndarray):
        self.text = np.frombuffer(text, np.uint8)
        # Bytes from every place to the end of its own text.
        self.room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(self.text))

    def hashes(self, starts: np.ndarray, length: int, mix: tuple[int, int]) -> np.ndarray:
        """Hashes of the strings of ``length`` bytes, a multiple of eight, at ``starts``.

        Strings of 8, 16, 32 ... bytes are hashed at every place, each from two of half its length, and
        those that make up ``length`` are joined.
        """
        if not len(starts):
            return np.zeros(0, np.uint64)
        size = 8
        known = np.ndarray(len(self.text) - 7, "<u8", self.text, strides=(1,)).astype(np.uint64)
        out, done = np.zeros(len(starts), np.uint64), 0
        while True:
            if length & size:
                out = _join(out, known[starts + done], mix)
                done += size
            if done == length:
                return out
            known = _join(known[:-size], known[size:], mix)
            size *= 2


class Strings:
    """The different strings of one length at some places of a piece, by bucket and key.

    Where ``strict``, the bucket comes from a hash of its own, and otherwise from the key.
    """

    def __init__(self, piece: Piece, starts: np.ndarray, length: int, buckets: int, strict: bool):
        key = piece.hashes(starts, length, _MIX[0])
        other = piece.hashes(starts, length, _MIX[1]) if strict else key
        bucket = (other >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        order = np.lexsort((key, bucket)) if strict else np.argsort(key)
        key, bucket = key[order], bucket[order]
        new = np.ones(len(order), bool)
        new[1:] = (key[1:] != key[:-1]) | (bucket[1:] != bucket[:-1])
        self.starts, self.order, self.number = starts, order, np.cumsum(new) - 1
        self.keys, self.buckets = key[new], bucket[new].astype(np.int32)

    def by_bucket(self) -> tuple[np.ndarray, np.ndarray]:
        """The buckets in use, and where the keys of each begin."""
        return np.unique(self.buckets, return_index=True)

    def repeated(self, answers) -> np.ndarray:
        """The places whose string also starts elsewhere, in this piece or, by ``answers``, in another."""
        twice = np.bincount(self.number, minlength=len(self.keys)) > 1
        _, first = self.by_bucket()
        ends = np.append(first, len(self.keys))[1:]
        for begin, end, bits in zip(first, ends, answers):
            twice[begin:end] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=end - begin).astype(bool)
        return np.sort(self.starts[self.order[twice[self.number]]])


def _samples(piece: Piece, buckets: int) -> Strings:
    places = (np.arange(0, len(piece.text), PERIOD)[:, None] + RESIDUES).ravel()
    places = places[places < len(piece.text)]
    return Strings(piece, places[piece.room[places] >= TIE_BYTES], TIE_BYTES, buckets, strict=False)


def _near(piece: Piece, ties: np.ndarray) -> np.ndarray:
    """Whether a full-length string starts at each place and has a tied sample below the period."""
    change = np.zeros(len(piece.text) + 1, np.int32)
    np.add.at(change, np.maximum(ties - PERIOD + 1, 0), 1)
    np.add.at(change, ties + 1, -1)
    return (np.cumsum(change)[:-1] > 0) & (piece.room >= MIN_BYTES)


def _around(piece: Piece, row: pa.RecordBatch, buckets: int) -> Strings:
    """The full-length strings around ties, as the row's column ``near`` marks them."""
    near = np.unpackbits(np.frombuffer(row.column("near")[0].as_py(), np.uint8), count=len(piece.text))
    return Strings(piece, np.flatnonzero(near), MIN_BYTES, buckets, strict=True)


def _planes(keys: np.ndarray) -> bytes:
    """Sorted keys byte by byte, highest first, which lets the shuffle's compression shorten them."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _keys(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(">u8").ravel().astype(np.uint64)


def _pieces_of(batches):
    """Each piece of a batch with its row."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            yield Piece(row.column("text")[0].as_py(), np.array(row.column("sizes")[0].as_py())), row


def _sent(table: DataFrame, size: int) -> DataFrame:
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def _compare(pieces: DataFrame, find, name: str) -> DataFrame:
    """``pieces`` with the column ``name``: the other pieces' answers about the strings that
    ``find(piece, row)`` gives, one bit per string and one value per bucket, in order."""
    def send(batches):
        for piece, row in _pieces_of(batches):
            strings = find(piece, row)
            buckets, first = strings.by_bucket()
            blobs = [_planes(k) for k in np.split(strings.keys, first[1:])] if len(buckets) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array([row.column("piece")[0].as_py()] * len(buckets), pa.int64()), pa.array(buckets, pa.int32()),
                 pa.array(blobs, pa.binary())], ["piece", "bucket", "keys"])

    def answer(table: pa.Table) -> pa.Table:
        sent = [_keys(blob) for blob in table.column("keys").to_pylist()]
        _, number, count = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
        shared = np.split(count[number] > 1, np.cumsum([len(k) for k in sent])[:-1])
        return pa.table([table.column("piece"), table.column("bucket"),
                         pa.array([np.packbits(s).tobytes() for s in shared], pa.binary())],
                        ["piece", "bucket", "bits"])

    answers = staged(
        pieces.mapInArrow(send, "piece long, bucket int, keys binary").groupBy("bucket")
        .applyInArrow(answer, "piece long, bucket int, bits binary"), f"repeats-{name}")
    size = answers.agg(F.sum(F.length("bits") + 16)).first()[0] or 0
    listed = answers.groupBy("piece").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("bucket", "bits"))), lambda a: a["bits"]).alias(name))
    return pieces.join(_sent(listed, size), "piece", "left")


def _piece_schema(id_type: str) -> str:
    return f"piece long, ids array<{id_type}>, alone array<boolean>, sizes array<long>, text binary"


def _pack(texts: DataFrame, id_type: str) -> DataFrame:
    """Texts packed into pieces: ``piece, ids, alone, sizes, text``."""
    def pack(batches):
        number, rows, size = TaskContext.get().partitionId() << 32, [], 0
        id_kind = pa.null()

        def piece():
            ids, alone, parts = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([ids], pa.list_(id_kind)), pa.array([alone], pa.list_(pa.bool_())),
                 pa.array([[len(p) for p in parts]], pa.list_(pa.int64())), pa.array([b"".join(parts)], pa.binary())],
                ["piece", "ids", "alone", "sizes", "text"])

        for batch in text_batches(batches):
            id_kind = batch.column("doc_id").type
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "alone", "text"))):
                rows.append(row)
                size += len(row[2])
                if size >= PIECE_BYTES:
                    yield piece()
                    number, rows, size = number + 1, [], 0
        if rows:
            yield piece()

    return texts.select("doc_id", "alone", "text").mapInArrow(pack, _piece_schema(id_type))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: every whole text without repeated strings.

    A byte goes if a string of ``MIN_BYTES`` bytes covers it that also starts anywhere else, in
    this text or another; all occurrences go. ``kept`` holds the other bytes. A missing text is
    an empty one. Ids may be missing or repeated; each row is a text of its own.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = id_and_text(docs).withColumn("text", F.col("text").cast("binary")) \
        .withColumns({"digest": F.sha2("text", 256), "n_bytes": F.length("text").cast("long")})
    copies = staged(texts.where(F.col("n_bytes") >= MIN_BYTES).groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id")).where("copies > 1"), "repeats-copies")
    texts = texts.join(_sent(copies, copies.count() * COPIES_ROW_BYTES), "digest", "left").withColumn("alone", F.col("copies").isNull())
    long_texts = texts.where(F.col("n_bytes") >= MIN_BYTES)
    pieces = staged(_pack(long_texts.where(F.col("alone") | F.col("doc_id").eqNullSafe(F.col("first_id"))), id_type),
                    "repeats-pieces", compression="zstd")
    buckets = max(MIN_BUCKETS, math.ceil((pieces.agg(F.sum(F.length("text"))).first()[0] or 0) / BUCKET_BYTES))

    packed = pieces.columns

    def mark(batches):
        for piece, row in _pieces_of(batches):
            ties = _samples(piece, buckets).repeated(row.column("ties")[0].as_py() or ())
            near = pa.array([np.packbits(_near(piece, ties)).tobytes()], pa.binary())
            yield row.select(packed).append_column("near", near)

    ties = _compare(pieces, lambda piece, _: _samples(piece, buckets), "ties")
    marked = staged(ties.mapInArrow(mark, f"{_piece_schema(id_type)}, near binary"), "repeats-near", compression="zstd")
    compared = _compare(marked, lambda piece, row: _around(piece, row, buckets), "starts")

    def cut(batches):
        for piece, row in _pieces_of(batches):
            starts = _around(piece, row, buckets).repeated(row.column("starts")[0].as_py() or ())
            change = np.zeros(len(piece.text) + 1, np.int64)
            change[starts] += 1
            change[starts + MIN_BYTES] -= 1
            gone = np.cumsum(change)[:-1] > 0
            rows, begin = [], 0
            for doc_id, alone, size in zip(*(row.column(c)[0].as_py() for c in ("ids", "alone", "sizes"))):
                text, out = piece.text[begin:begin + size], gone[begin:begin + size]
                begin += size
                if alone:
                    spans = int(np.count_nonzero(np.diff(out.astype(np.int8), prepend=0) == 1))
                    rows.append((doc_id, size, int(out.sum()), spans, text[~out].tobytes()))
            columns = zip(*rows) if rows else [()] * 5
            kinds = [row.column("ids").type.value_type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    single = compared.mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
    # A long text that occurs again goes whole, and a short one has no string to lose.
    whole = texts.where(~F.col("alone") | (F.col("n_bytes") < MIN_BYTES)).select(
        "doc_id", "n_bytes", F.when(F.col("alone"), 0).otherwise(F.col("n_bytes")).cast("long").alias("n_removed"),
        F.when(F.col("alone"), 0).otherwise(1).cast("long").alias("n_spans"),
        F.when(F.col("alone"), F.col("text")).otherwise(F.lit(b"")).alias("kept"))
    return single.unionByName(whole)


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without repeated strings, as a digest."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
