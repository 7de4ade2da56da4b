"""Duplicate detection: look-alike names and exactly matching product pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_key
from tidemark.functions.text import fold_homoglyphs, strip_text


def dedup_homoglyph_names(df: DataFrame, id_col: str = "customer_id",
                          name_col: str = "full_name") -> DataFrame:
    """``(id, new_id, name_cleaned)`` for every row with a parseable id; no row is dropped.

    Names are folded (Latin look-alikes to Cyrillic, nothing else, case kept) and stripped;
    ``new_id`` is the least id sharing the folded name. The group minimum is a grouped
    aggregate joined back by name, so a very common name is combined on the map side
    instead of being gathered into one window partition. A NULL name gets NULL results.
    """
    rows = df.select(parse_key(id_col).alias("id"),
                     strip_text(fold_homoglyphs(F.col(name_col))).alias("name_cleaned")) \
        .where(F.col("id").isNotNull())
    least = rows.where(F.col("name_cleaned").isNotNull()).groupBy("name_cleaned") \
        .agg(F.min("id").alias("new_id"))
    return rows.join(least, "name_cleaned", "left").select("id", "new_id", "name_cleaned")


def duplicate_pairs(df: DataFrame, id_col: str = "product_id",
                    keys: tuple[str, ...] = ("product_name", "category"),
                    out_key: str = "category") -> DataFrame:
    """``(id1, id2, category)`` for distinct ids whose ``keys`` are exactly equal, id1 < id2.

    Repeated rows are reduced to one per (keys, id) first, so they never repeat a pair. The
    self-join is an equi-join on the keys with a residual ``<`` on the id, never a nested
    loop; its output is quadratic in a group's size by definition, and adaptive execution
    splits a very large group's partition across tasks. NULL keys never match.
    """
    rows = df.select(parse_key(id_col).alias("id"), *[F.col(k) for k in keys]) \
        .where(F.col("id").isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    rows = rows.distinct()
    a = rows.select(F.col("id").alias("id1"), *[F.col(k).alias(f"a_{k}") for k in keys])
    b = rows.select(F.col("id").alias("id2"), *[F.col(k).alias(f"b_{k}") for k in keys])
    cond = F.col("id1") < F.col("id2")
    for k in keys:
        cond = cond & (F.col(f"a_{k}") == F.col(f"b_{k}"))
    pairs = a.join(b, cond)
    return pairs.select("id1", "id2", F.col(f"a_{out_key}").alias(out_key)).distinct() \
        .orderBy("id1", "id2")
