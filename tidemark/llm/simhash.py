"""Near-duplicate documents by SimHash, found with multi-index hashing.

A document's 64-bit fingerprint holds the majority bits of the hashes of its word shingles.
Fingerprints at most four bits apart are linked. Cut into three segments, two such
fingerprints are at most one bit apart in the first or the second segment, or equal in the
third; so each fingerprint looks up the small Hamming balls of its segments in tables of all
fingerprints, and the whole distance is checked for what it finds there.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import id_and_text, read_table, staged, text_batches
from tidemark.operators.graph import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# First bit, width and search radius of the segments.
SEGMENTS = ((0, 21, 1), (21, 21, 1), (42, 22, 0))
# Buckets with more fingerprints than this are compared in blocks instead of pair by pair.
CROWDED = 48
BLOCK = 4096


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit integer.

    Repeated shingles count each time. A text shorter than a shingle is one shingle; a text
    without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(line, HASH_SEED)]
    else:
        ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
        starts = [0, *(e + 1 for e in ends)]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(line[s:e], HASH_SEED) for s, e in zip(starts, ends[shingle_words - 1:])]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = np.array(hashes[at:at + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, mark, fp`` of every whole text; a missing text is an empty one.

    ``mark`` is a hash of the text, to tell documents apart that share an id.
    """
    def digest(batches):
        for batch in text_batches(batches):
            fps = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("mark"), pa.array(fps, pa.int64())],
                ["doc_id", "mark", "fp"])

    source = id_and_text(docs).select("doc_id", _mark(), F.col("text").cast("binary"))
    return source.mapInArrow(
        digest, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, mark long, fp long")


def _mark() -> Column:
    return F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("mark")


def _table(fps: DataFrame) -> DataFrame:
    """Every fingerprint under the value of each of its segments."""
    parts = [F.struct(F.lit(n).alias("segment"), _part("fp", start, width).alias("value"))
             for n, (start, width, _) in enumerate(SEGMENTS)]
    return fps.select(F.col("fp").alias("other"), F.inline(F.array(*parts)))


def _part(column: str, start: int, width: int):
    return F.shiftrightunsigned(column, start).bitwiseAND(F.lit((1 << width) - 1))


def _probes(fps: DataFrame) -> DataFrame:
    """The segment values within each search radius.

    Of two values one bit apart, only the one that lacks the bit looks for the other.
    """
    def ball(n: int, start: int, width: int, radius: int):
        value = _part("fp", start, width)
        near = F.array(value)
        if radius:
            bits = F.array(*(F.lit(1 << b).cast("long") for b in range(width)))
            missing = F.filter(bits, lambda bit: value.bitwiseAND(bit) == 0)
            near = F.concat(near, F.transform(missing, lambda bit: value.bitwiseOR(bit)))
        return F.transform(near, lambda v: F.struct(F.lit(n).alias("segment"), v.alias("value")))

    balls = [ball(n, *segment) for n, segment in enumerate(SEGMENTS)]
    return fps.select("fp", F.inline(F.concat(*balls)))


def spanning_links(values: np.ndarray, max_distance: int = MAX_DISTANCE) -> list[tuple[int, int]]:
    """Links that connect whatever the links among ``values`` connect, one less than members.

    Breadth-first: a reached value takes all unreached ones near it, so a dense group costs
    one comparison of its first member with the rest.
    """
    left, links, queue = np.unique(values), [], []
    while len(left):
        if not queue:
            queue.append(left[0])
            left = left[1:]
        at = queue.pop()
        near = np.bitwise_count(np.bitwise_xor(left, at).view(np.uint64)) <= max_distance
        if near.any():
            reached = left[near]
            links += [(int(at), int(x)) for x in reached]
            queue.extend(reached)
            left = left[~near]
    return links


def links(fps: DataFrame) -> DataFrame:
    """``a, b``: fingerprint pairs that connect all fingerprints within the distance.

    ``fps`` has distinct ``fp``. Ordinary buckets give every link in them. A crowded bucket,
    as a large group of near copies makes, is cut into blocks; each pair of blocks is compared
    whole but returns only links that span its groups.
    """
    table, probes = _table(fps), _probes(fps)
    crowded = staged(table.groupBy("segment", "value").count().where(F.col("count") > CROWDED),
                     "simhash-crowded")
    keys = crowded.select("segment", "value")
    sparse = table.join(keys, ["segment", "value"], "left_anti")
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= MAX_DISTANCE
    pairs = probes.alias("p").join(
        sparse.alias("t"), (F.col("p.segment") == F.col("t.segment"))
        & (F.col("p.value") == F.col("t.value")) & (F.col("fp") != F.col("other")) & near
    ).select(F.col("fp").alias("a"), F.col("other").alias("b"))

    n_blocks = F.ceil(F.col("count") / BLOCK)

    def blocks(rows: DataFrame, column: str, name: str) -> DataFrame:
        return rows.join(crowded, ["segment", "value"]).groupBy(
            "segment", "value", F.pmod(F.xxhash64(column), n_blocks).alias(name)
        ).agg(F.collect_set(column).alias(f"{name}_fps"))

    def span(batches):
        for batch in batches:
            for left, right in zip(batch.column("left_fps"), batch.column("right_fps")):
                found = spanning_links(np.concatenate(
                    [left.values.to_numpy(), right.values.to_numpy()]))
                a, b = zip(*found) if found else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    compared = blocks(probes, "fp", "left").join(
        blocks(table, "other", "right"), ["segment", "value"]).select("left_fps", "right_fps")
    return pairs.union(compared.mapInArrow(span, "a long, b long"))


def groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, mark, fp, component, component_id``: the last is the least document id that
    links reach, itself included."""
    prints = staged(fingerprints(docs, shingle_words), "simhash-fingerprints")
    first = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    connected = connected_components(links(first.select("fp")))
    component = first.join(connected, first["fp"] == connected["v"], "left").select(
        "fp", "first_id", F.coalesce("m", "fp").alias("component"))
    least = component.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = component.join(least, "component").select("fp", "component", "component_id")
    return prints.join(named, "fp")


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The document with the least id of every group of near duplicates, all columns kept.

    Of rows that repeat this id within the group one stays; other texts under the same id belong to
    other groups. Rows without a ``doc_id`` stay: nothing tells which of a group they would be.
    """
    key = ["doc_id", "mark"]
    texts = groups(docs, shingle_words).where("doc_id IS NOT NULL").groupBy("component", *key).count()
    first = texts.groupBy("component").agg(F.min(F.struct(*key)).alias("first"))
    # Only texts with something to drop meet the documents again.
    repeats = staged(texts.join(first, "component").select(
        *key, (F.struct(*key) == F.col("first")).alias("stays"), "count").where("NOT stays OR count > 1"),
        "simhash-repeats")
    marked = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", _mark())
    single = marked.join(repeats, key, "left_anti")
    copied = marked.join(repeats.where("stays"), key, "left_semi").groupBy(*key).agg(
        F.first("_row").alias("_row"))
    return single.select("_row.*").union(copied.select("_row.*"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return groups(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
