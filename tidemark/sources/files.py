"""Readers for the retail exports as files.

Every reader uses a fixed all-text schema (no type inference), keeps text exactly as
written, and attaches the source order (``_order``, and optionally a dense ``row_order``)
so that "first row per key" rules can be applied later. A path may be one file or a
folder of files; files are taken in name order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.parse import null_tokens
from tidemark.sources.ordering import ORDER_COL, with_row_order, with_split_order


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def _finish(df: DataFrame, columns: list[str], null_missing_tokens: bool,
            row_order: bool) -> DataFrame:
    df = with_split_order(df).select(*columns, ORDER_COL)
    if null_missing_tokens:
        df = df.withColumns({c: null_tokens(c) for c in columns})
    return with_row_order(df) if row_order else df


def scan_delimited(spark: SparkSession, path: str, columns: list[str], sep: str = ",",
                   multi_line: bool = True, null_missing_tokens: bool = True,
                   row_order: bool = False) -> DataFrame:
    """Headed delimited text (UTF-8, byte-order mark allowed) as all-text columns.

    Fields may be quoted, with inner quotes doubled; ``multi_line`` allows line breaks
    inside quoted fields, which reads each file in one task, so large exports should come
    as several files. Spaces, tabs and case are kept; missing-value tokens become NULL.
    """
    df = (spark.read.schema(text_schema(columns))
          .option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
          .option("multiLine", multi_line).option("encoding", "UTF-8")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("mode", "PERMISSIVE")
          .csv(path))
    return _finish(df, columns, null_missing_tokens, row_order)


def scan_csv(spark: SparkSession, path: str, columns: list[str], **kw) -> DataFrame:
    """Comma-separated export; see :func:`scan_delimited`."""
    return scan_delimited(spark, path, columns, sep=",", **kw)


def scan_json_array(spark: SparkSession, path: str, columns: list[str],
                    row_order: bool = False) -> DataFrame:
    """JSON documents each holding an array of flat objects: one row per element.

    Values are read as text exactly (no token handling, so '' stays ''); an absent key is
    NULL. A document is parsed whole in one task and never split inside a record, so an
    export scales by its number of documents.
    """
    df = (spark.read.schema(text_schema(columns)).option("multiLine", True)
          .option("encoding", "UTF-8").option("mode", "PERMISSIVE").json(path))
    return _finish(df, columns, False, row_order)


def scan_xml(spark: SparkSession, path: str, columns: list[str], row_tag: str = "event",
             row_order: bool = False) -> DataFrame:
    """XML with one ``row_tag`` element per row and one child element per column.

    Child text is kept exactly, surrounding spaces included; attributes are ignored; an
    absent or empty child is NULL.
    """
    df = (spark.read.format("xml").schema(text_schema(columns)).option("rowTag", row_tag)
          .option("ignoreSurroundingSpaces", False).option("excludeAttribute", True)
          .option("mode", "PERMISSIVE").load(path))
    df = df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in columns})
    return _finish(df, columns, False, row_order)
