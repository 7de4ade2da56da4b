"""The five retail exports read together as one bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.files import scan_csv, scan_delimited, scan_json_array, scan_xml
from tidemark.sources.landing import RAW_COLUMNS
from tidemark.sources.workbooks import scan_workbooks


def read_customers_csv(spark: SparkSession, path: str, **kw) -> DataFrame:
    return scan_csv(spark, path, RAW_COLUMNS["customers"], **kw)


def read_payments_caret(spark: SparkSession, path: str, **kw) -> DataFrame:
    return scan_delimited(spark, path, RAW_COLUMNS["payments"], sep="^", **kw)


def read_orders_json_array(spark: SparkSession, path: str, **kw) -> DataFrame:
    return scan_json_array(spark, path, RAW_COLUMNS["orders"], **kw)


def read_products_workbooks(spark: SparkSession, path: str, **kw) -> DataFrame:
    return scan_workbooks(spark, path, RAW_COLUMNS["products"], **kw)


def read_site_events_xml(spark: SparkSession, path: str, **kw) -> DataFrame:
    return scan_xml(spark, path, RAW_COLUMNS["events"], row_tag="event", **kw)


READERS = {
    "customers": read_customers_csv,
    "orders": read_orders_json_array,
    "products": read_products_workbooks,
    "events": read_site_events_xml,
    "payments": read_payments_caret,
}


def extract_all(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Read the five exports (``paths`` maps source name to file or folder) lazily."""
    return {source: READERS[source](spark, path) for source, path in paths.items()}


def bundle_row_counts(bundle: dict[str, DataFrame]) -> DataFrame:
    """One row per source with the number of rows read."""
    frames = [df.groupBy().count().select(F.lit(source).alias("source"),
                                          F.col("count").alias("row_count"))
              for source, df in bundle.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
