"""What re-sent retail rows changed.

The load keeps the first row of every id. Sources send some rows again with other values, such
as an order that was cancelled later; this job lists those changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_key

ID_COLUMNS = {"customers": "customer_id", "products": "product_id", "orders": "order_id", "payments": "payment_id"}

# Rows of one id are put in order within so many rows of the source at a time.
BLOCK_ROWS = 1_000_000


def changed_values(rows: DataFrame, id_column: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``id, row_order, column_name, old_value, new_value`` for each text that differs from the
    row before it with the same id.

    ``rows`` are all text, beside their ``row_order``. Texts are compared exactly and NULL
    equals only NULL; rows without a valid id are left out. The rows of one id are compared
    block by block, and only the last row of each block is carried to the next, so an id with
    a large part of all rows is spread over tasks.
    """
    columns = [c for c in rows.columns if c not in (id_column, "row_order")]
    keyed = rows.select(
        parse_key(id_column).alias("id"), "row_order", F.floor(F.col("row_order") / block_rows).alias("block"),
        F.struct("row_order", *columns).alias("now")).where("id IS NOT NULL")
    carried = keyed.groupBy("id", "block").agg(F.max_by("now", "row_order").alias("last")).select(
        "id", "block", F.lag("last").over(Window.partitionBy("id").orderBy("block")).alias("carried"))
    before = F.lag("now").over(Window.partitionBy("id", "block").orderBy("row_order"))
    pairs = keyed.withColumn("before", before).join(carried, ["id", "block"]) \
        .withColumn("before", F.coalesce("before", "carried")).where("before IS NOT NULL")
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"before.{c}").alias("old_value"),
                                F.col(f"now.{c}").alias("new_value")) for c in columns))
    return pairs.select("id", "row_order", F.inline(values)).where("NOT old_value <=> new_value")


def resend_change_log(sources: dict[str, DataFrame]) -> DataFrame:
    """The changes in all given sources, each named as in ``ID_COLUMNS``."""
    return reduce(DataFrame.unionByName, (
        changed_values(rows, ID_COLUMNS[name]).select(F.lit(name).alias("source"), "*")
        for name, rows in sources.items()))
