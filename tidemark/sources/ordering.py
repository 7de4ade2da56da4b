"""Source order for rows read from files.

Several rules ("the first row per key wins") depend on the order of rows in the source
files. Spark does not keep that order through shuffles, so readers attach it as a column
right after the scan:

* ``_order`` – a sortable struct ``(file, position)`` that can be compared across files.
* ``row_order`` – a dense 0-based position across all files in name order, derived from
  ``_order`` with one small aggregate per file split; no row passes through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER_COL = "_order"


def with_split_order(df: DataFrame) -> DataFrame:
    """Attach ``_order`` for a splittable text source (CSV, XML, JSON).

    Within one file split Spark reads rows in file order, and
    ``monotonically_increasing_id`` grows by one per row inside a task, so
    (file path, split start, id) orders the rows as they appear in the files.
    """
    return df.withColumn(
        ORDER_COL,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("seq"),
        ),
    )


def with_parquet_order(df: DataFrame) -> DataFrame:
    """Attach ``_order`` for Parquet: (file path, row index inside the file)."""
    return df.withColumn(
        ORDER_COL,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.lit(0).cast("bigint").alias("split"),
            F.col("_metadata.row_index").alias("seq"),
        ),
    )


def with_row_order(df: DataFrame, out: str = "row_order") -> DataFrame:
    """Add a dense 0-based position across files from an existing ``_order`` column.

    Counts and the first sequence number are taken per (file, split); a running sum over
    that small table, whose size is the number of input splits rather than rows, gives each
    split's offset. The join back lets the planner broadcast the split table when its
    measured size allows, and shuffle it otherwise.
    """
    parts = (
        df.select(F.col(f"{ORDER_COL}.file").alias("__f"), F.col(f"{ORDER_COL}.split").alias("__s"),
                  F.col(f"{ORDER_COL}.seq").alias("__q"))
        .groupBy("__f", "__s")
        .agg(F.count(F.lit(1)).alias("__n"), F.min("__q").alias("__q0"))
    )
    running = Window.orderBy("__f", "__s").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("__off", F.coalesce(F.sum("__n").over(running), F.lit(0)))
    joined = df.join(
        parts.select("__f", "__s", "__off", "__q0"),
        (F.col(f"{ORDER_COL}.file") == F.col("__f")) & (F.col(f"{ORDER_COL}.split") == F.col("__s")),
        "inner",
    )
    return joined.withColumn(out, (F.col("__off") + F.col(f"{ORDER_COL}.seq") - F.col("__q0")).cast("bigint")) \
        .drop("__f", "__s", "__off", "__q0")
