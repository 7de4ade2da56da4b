"""Spreadsheet (XLSX) workbooks: the first sheet of every workbook in a folder.

Each workbook is decoded on an executor inside ``mapInPandas`` with ``zipfile`` and
``xml.etree``: the first sheet is found through the workbook's relationships, shared and
inline strings, numbers and booleans are read as text, and sparse rows keep their column
positions. Rows are handed on while their sheet is being parsed, so memory does not grow with
the rows of a workbook; a catalogue scales by its number of workbooks.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.parse import null_tokens
from tidemark.sources.ordering import ORDER_COL, with_row_order

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Rows that a worker hands on at a time.
CHUNK_ROWS = 10_000


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _row_values(row: ET.Element, shared: list[str]) -> list[str | None]:
    cells: dict[int, str | None] = {}
    for pos, c in enumerate(row.findall("m:c", _NS)):
        ref = c.get("r")
        idx = _column_index(ref) if ref else pos
        kind = c.get("t", "n")
        v = c.find("m:v", _NS)
        if kind == "s":
            val = shared[int(v.text)] if v is not None else None
        elif kind == "inlineStr":
            node = c.find("m:is", _NS)
            val = _text(node) if node is not None else None
        elif kind == "b":
            val = None if v is None else ("TRUE" if v.text == "1" else "FALSE")
        else:
            val = v.text if v is not None else None
        cells[idx] = val
    width = max(cells) + 1 if cells else 0
    return [cells.get(i) for i in range(width)]


def first_sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """The rows of the first sheet, one by one, as lists of text (None for an empty cell)."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = set(zf.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", _NS)
        rel_id = first.get(f"{{{_REL_NS}}}id")
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall(f"{{{_PKG_REL_NS}}}Relationship")
                      if r.get("Id") == rel_id)
        sheet_path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        with zf.open(sheet_path) as sheet:
            parents = []
            for event, node in ET.iterparse(sheet, events=("start", "end")):
                if event == "start":
                    parents.append(node)
                    continue
                parents.pop()
                if node.tag == f"{{{_NS['m']}}}row":
                    yield _row_values(node, shared)
                    parents[-1].remove(node)


def scan_workbooks(spark: SparkSession, path: str, columns: list[str],
                   null_missing_tokens: bool = True, row_order: bool = False) -> DataFrame:
    """Rows of the first sheet of every ``*.xlsx`` under ``path``, headers from row one.

    Columns are matched by header name; a listed column missing from a workbook is NULL.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path) \
        .select("path", "content")
    out_schema = T.StructType([T.StructField("__file", T.StringType()),
                               T.StructField("__row", T.LongType())]
                              + [T.StructField(c, T.StringType()) for c in columns])

    def decode(batches):
        for pdf in batches:
            for file_path, content in zip(pdf["path"], pdf["content"]):
                rows = first_sheet_rows(bytes(content))
                where = {name: i for i, name in enumerate(next(rows, [])) if name is not None}
                places = [where.get(c) for c in columns]
                records = ((file_path, n, *(r[i] if i is not None and i < len(r) else None for i in places))
                           for n, r in enumerate(rows))
                for chunk in batched(records, CHUNK_ROWS):
                    yield pd.DataFrame(list(chunk), columns=out_schema.fieldNames())

    df = files.mapInPandas(decode, out_schema)
    df = df.withColumn(ORDER_COL, F.struct(F.col("__file").alias("file"),
                                           F.lit(0).cast("bigint").alias("split"),
                                           F.col("__row").alias("seq")))
    df = df.select(*columns, ORDER_COL)
    if null_missing_tokens:
        df = df.withColumns({c: null_tokens(c) for c in columns})
    return with_row_order(df) if row_order else df
