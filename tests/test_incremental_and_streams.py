"""Batch merges and streams end equal to one-shot cleaning, across replays and restarts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.plans import quality, retail
from tidemark.plans.music import genre_region_listens, monthly_listens
from tidemark.session import work_dir
from tidemark.sources.landing import RAW_COLUMNS, RAW_TABLES, read_table
from tidemark.sources.ordering import with_parquet_order, with_row_order


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _slices(df, n, bounds):
    df = with_row_order(df)
    return [df.where((F.col("row_order") >= lo) & (F.col("row_order") < hi)).drop("row_order")
            for lo, hi in zip(bounds, bounds[1:])]


def _in_two_files(spark, name):
    """The retail exports of a test folder, each cut into two files in row order."""
    tables, folder = data_dir(name), work_dir(spark, "t-two-files")
    for table in RAW_TABLES.values():
        rows = with_parquet_order(read_table(spark, tables, table)).repartitionByRange(2, "_order") \
            .sortWithinPartitions("_order").drop("_order")
        rows.write.parquet(f"{folder}/{table}.parquet")
        assert len(read_table(spark, folder, table).inputFiles()) == 2
    return folder


def _land(spark, tables, table, columns, landing, lo_slice, hi_slice, slices=4):
    df = with_parquet_order(read_table(spark, tables, table)) \
        .select(*columns, F.col("_order.seq").alias("_pos"))
    n = df.count()
    for i in range(lo_slice, hi_slice):
        (df.where((F.col("_pos") >= n * i // slices) & (F.col("_pos") < n * (i + 1) // slices))
         .withColumn("slice", F.lit(i)).coalesce(1).write.mode("append").partitionBy("slice")
         .parquet(landing))


def _one_row(spark, source):
    order = F.struct(F.lit("").alias("file"), F.lit(0).cast("bigint").alias("split"), F.lit(0).cast("bigint").alias("seq"))
    return spark.createDataFrame([["1"] * len(RAW_COLUMNS[source])], RAW_COLUMNS[source]).withColumn("_order", order)


def test_events_are_checked_before_they_are_stored_for_reuse(spark):
    stored = {}
    quality.clean_bundle({s: _one_row(spark, s) for s in RAW_COLUMNS}, lambda df, name: stored.setdefault(name, df))
    assert [r._known_customer for r in stored["events_read"].collect()] == [True]
