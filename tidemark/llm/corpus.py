"""Shared reading and staging steps of the corpus operators."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidemark.session import work_dir

# Word separators: the space and the control characters from tab to carriage return.
WORD = "[^\\x20\\x09-\\x0D]+"

# Texts that a Python worker unpacks at a time.
SLICE_BYTES = 8 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` only, a missing text read as an empty one."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def fold(doc_id: Column, folds: int = 5) -> Column:
    """The cross-validation fold of a document, from the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % folds


def staged(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back, so later steps reuse it
    and a lost executor costs no recomputation of what came before."""
    spark = df.sparkSession
    path = f"{work_dir(spark, label)}/table"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@F.pandas_udf(LongType())
def word_count(text: pd.Series) -> pd.Series:
    """Words of a text given as UTF-8 bytes; bytes split at exactly the six separators."""
    return text.map(lambda b: len(b.split())).astype("int64")


def text_batches(batches, text: str = "text"):
    """Arrow batches in small slices, so a batch of very long texts stays bounded."""
    for batch in batches:
        size = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.column(text).nbytes))
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)
