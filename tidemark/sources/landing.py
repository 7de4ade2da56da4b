"""Parquet landing tables: the project's tables as stored, and the retail exports as read.

The retail exports land as all-text Parquet tables with the same rows the file readers
produce before their missing-value handling. ``read_raw`` applies the same per-source rules
as the file readers, so the cleaners see identical input either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import null_tokens
from tidemark.sources.ordering import ORDER_COL, with_parquet_order

# Column lists of the five retail exports, in file order.
RAW_COLUMNS = {
    "customers": ["customer_id", "full_name", "email", "phone", "city", "created_at"],
    "products": ["product_id", "product_name", "category", "price", "currency", "is_active"],
    "orders": ["order_id", "customer_id", "product_id", "quantity", "unit_price", "currency",
               "order_timestamp", "status"],
    "payments": ["payment_id", "order_id", "payment_method", "amount", "currency",
                 "payment_timestamp"],
    "events": ["event_id", "customer_id", "event_type", "event_timestamp", "product_id"],
}

# Landing table name of each retail source.
RAW_TABLES = {
    "customers": "raw_customers",
    "products": "raw_products",
    "orders": "raw_orders",
    "payments": "raw_payments",
    "events": "raw_site_events",
}

# How each export's reader treats missing values: CSV and workbook readers null the
# missing-value tokens, the XML reader nulls empty elements, JSON keeps text as it is.
MISSING_RULE = {
    "customers": "tokens",
    "products": "tokens",
    "payments": "tokens",
    "events": "empty",
    "orders": "none",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A project table as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def apply_missing_rule(df: DataFrame, source: str) -> DataFrame:
    """Null missing values the way the source's file reader does."""
    rule = MISSING_RULE[source]
    cols = RAW_COLUMNS[source]
    if rule == "tokens":
        return df.withColumns({c: null_tokens(c) for c in cols})
    if rule == "empty":
        return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})
    return df


def read_raw(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    """One retail export as its reader returns it: all-text columns plus ``_order``."""
    df = read_table(spark, tables_dir, RAW_TABLES[source])
    df = with_parquet_order(df).select(*[F.col(c).cast("string") for c in RAW_COLUMNS[source]],
                                       ORDER_COL)
    return apply_missing_rule(df, source)


def read_raw_bundle(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All five retail exports, lazily, keyed by source name."""
    return {source: read_raw(spark, tables_dir, source) for source in RAW_COLUMNS}


MUSIC_TABLES = ("genres", "artists", "albums", "songs", "song_genres", "song_artists",
                "listening_logs")


def read_music(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The seven music tables, lazily, keyed by table name."""
    return {name: read_table(spark, tables_dir, name) for name in MUSIC_TABLES}
