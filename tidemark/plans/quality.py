"""Retail cleaning with a data-quality issue log.

Each cleaner takes the export as read (all-text columns plus the ``_order`` source-order
column) and returns ``(clean, issues)``. The order of steps is part of the meaning: it
decides which rows are logged and what their snapshots hold, so every cleaner follows a
fixed sequence and documents it.

Scale notes
* "First row per key" is a row number filtered to 1: Spark then keeps one row per key inside
  each map task, so a key repeated a million times never reaches a single task whole.
* Parent checks mark every row in one join against the cleaned parents' keys; accepted rows
  and issues both follow from the marks. The keys are never collected; the planner broadcasts
  a parent side only when its measured size is small, and adaptive execution splits hot keys
  (the wholesale buyer, the bestselling product).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.parse import (
    line_amount,
    parse_bool,
    parse_key,
    parse_money,
    parse_timestamp,
    parse_whole,
    row_snapshot,
)
from tidemark.functions.text import clean_full_name, fill_default, normalize_email, normalize_phone
from tidemark.sources.landing import RAW_COLUMNS
from tidemark.sources.ordering import ORDER_COL

# Issue labels written to the log; the dash in the parent checks is U+2014.
MISSING_EMAIL = "missing email"
INVALID_CREATED_AT = "invalid created_at"
MISSING_PRICE = "missing price"
INVALID_ORDER_TS = "invalid order_timestamp"
UNKNOWN_PRODUCT = "unknown product_id — not in dim_products"
UNKNOWN_CUSTOMER = "unknown customer_id — not in dim_customers"
INVALID_AMOUNT = "invalid amount"
INVALID_PAYMENT_TS = "invalid payment_timestamp"
UNKNOWN_ORDER = "unknown order_id — not in fact_orders"
MISSING_EVENT_IDS = "missing event_id or customer_id"
INVALID_EVENT_TS = "invalid event_timestamp"
PHANTOM_CUSTOMER = "phantom customer_id=999999"

PHANTOM_CUSTOMER_ID = 999999

# Optional hook that fixes an intermediate frame, e.g. by writing it to shared storage.
Materialize = Callable[[DataFrame, str], DataFrame] | None

ISSUE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("row_id", T.StringType()),
    T.StructField("issue", T.StringType()),
    T.StructField("data", T.MapType(T.StringType(), T.StringType())),
])

CLEAN_SCHEMAS = {
    "customers": "customer_id bigint, full_name string, email string, phone string, "
                 "city string, created_at timestamp_ntz",
    "products": "product_id bigint, product_name string, category string, "
                "price decimal(18,2), currency string, is_active boolean",
    "orders": "order_id bigint, customer_id bigint, product_id bigint, quantity bigint, "
              "unit_price decimal(18,2), amount decimal(18,2), currency string, "
              "order_timestamp timestamp_ntz, status string",
    "payments": "payment_id bigint, order_id bigint, payment_method string, "
                "amount decimal(18,2), currency string, payment_timestamp timestamp_ntz",
    "events": "event_id string, customer_id string, event_type string, "
              "event_timestamp timestamp_ntz, product_id string",
}


def log_issues(df: DataFrame, source: str, id_col: str, issue: str, cond,
               columns: list[str]) -> DataFrame:
    """One issue record per row matching ``cond``, with the row's values at this step."""
    return df.where(cond).select(
        F.lit(source).alias("source"),
        F.col(id_col).cast("string").alias("row_id"),
        F.lit(issue).alias("issue"),
        row_snapshot(columns).alias("data"),
    )


def issue_if(cond: Column, issue: str, columns: list[str], **values: Column) -> Column:
    """The issue with the row's values where ``cond`` holds, else NULL; see :func:`log_found`.

    ``values`` replace columns whose logged value is not the current one.
    """
    pairs = [x for c in columns for x in (F.lit(c), values.get(c, F.col(c)).cast("string"))]
    return F.when(cond, F.struct(F.lit(issue).alias("issue"), F.create_map(*pairs).alias("data")))


def log_found(df: DataFrame, source: str, id_col: str, *found: Column) -> DataFrame:
    """Issue records of several checks, made in one pass over the rows."""
    return df.select(F.lit(source).alias("source"), F.col(id_col).cast("string").alias("row_id"),
                     F.inline(F.array(*found))).where(F.col("issue").isNotNull())


def mark_known(df: DataFrame, key: str, parents: DataFrame, parent_key: str, mark: str) -> DataFrame:
    """Add whether ``key`` is among the parents' keys; NULL is not."""
    keys = parents.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias(key)).distinct() \
        .withColumn(mark, F.lit(True))
    return df.join(keys, key, "left").withColumn(mark, F.coalesce(F.col(mark), F.lit(False)))


def first_per_key(df: DataFrame, key: str, order: str = ORDER_COL) -> DataFrame:
    """Keep the first row (smallest ``order``) of every ``key`` value; NULL keys form one group."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(order))
    return df.withColumn("__place", place).where(F.col("__place") == 1).drop("__place")


def clean_customers(raw: DataFrame, already_seen: DataFrame | None = None,
                    materialize: Materialize = None) -> tuple[DataFrame, DataFrame]:
    """'missing email' on every row, first row per key, then phones, e-mails, names, dates.

    A NULL key is kept (as one row); the warehouse constraint check reports it. When
    ``already_seen`` (a one-column frame ``_key`` of customer keys, NULL allowed) is given,
    keys in it were taken by earlier rows and are skipped, so cleaning consecutive batches
    gives the same rows as cleaning them all at once.
    """
    cols = RAW_COLUMNS["customers"]
    issues = [log_issues(raw, "customers", "customer_id", MISSING_EMAIL,
                         F.col("email").isNull(), cols)]
    df = raw.withColumn("_key", parse_key("customer_id"))
    df = _unseen(first_per_key(df, "_key"), already_seen)
    # Per-row normalisations give the same surviving rows before or after the dedup, so
    # they run after its shuffle, in parallel and on fewer rows.
    df = df.withColumns({
        "phone": normalize_phone("phone"),
        "email": normalize_email("email"),
        "full_name": clean_full_name("full_name"),
        "created_at": parse_timestamp("created_at"),
    })
    df = _materialize(materialize, df, "customers_first")
    issues.append(log_issues(df, "customers", "customer_id", INVALID_CREATED_AT,
                             F.col("created_at").isNull(), cols))
    clean = df.select(F.col("_key").alias("customer_id"), "full_name", "email", "phone", "city",
                      "created_at")
    return clean, _union(issues)


def clean_products(raw: DataFrame, already_seen: DataFrame | None = None,
                   materialize: Materialize = None) -> tuple[DataFrame, DataFrame]:
    """First row per key, numeric price ('missing price' when unparseable), then drop NULL keys.

    ``already_seen`` (column ``_key``) lists product keys that earlier rows took.
    """
    cols = RAW_COLUMNS["products"]
    df = raw.withColumn("_key", parse_key("product_id"))
    df = _unseen(first_per_key(df, "_key"), already_seen)
    df = df.withColumns({"price": parse_money("price"), "is_active": parse_bool("is_active")})
    df = _materialize(materialize, df, "products_first")
    issues = log_issues(df, "products", "product_id", MISSING_PRICE, F.col("price").isNull(), cols)
    clean = df.where(F.col("_key").isNotNull()).select(
        F.col("_key").alias("product_id"), "product_name", "category", "price", "currency",
        "is_active")
    return clean, issues


def clean_orders(raw: DataFrame, products: DataFrame, customers: DataFrame,
                 already_seen: DataFrame | None = None,
                 materialize: Materialize = None) -> tuple[DataFrame, DataFrame]:
    """Times on every row, first row per order, amounts, then parent checks.

    Rows without an order key or a customer are dropped silently; an unknown or missing
    product is logged and dropped; among the rest an unknown customer is logged and dropped.
    ``products`` and ``customers`` are the cleaned dimensions. ``already_seen`` (column
    ``_key``) lists order keys that earlier rows took, accepted or not; their re-sends are
    ignored.
    """
    cols = RAW_COLUMNS["orders"]
    df = raw.withColumn("order_timestamp", parse_timestamp("order_timestamp"))
    issues = [log_issues(df, "orders", "order_id", INVALID_ORDER_TS,
                         F.col("order_timestamp").isNull(), cols)]
    df = df.withColumn("_key", parse_key("order_id"))
    df = _unseen(first_per_key(df, "_key"), already_seen)
    df = df.where(F.col("_key").isNotNull() & F.col("customer_id").isNotNull())
    # Money is parsed after the dedup shuffle, in parallel and on surviving rows only.
    df = df.withColumns({
        "amount": line_amount("quantity", "unit_price"),
        "unit_price": parse_money("unit_price"),
        "quantity": parse_whole("quantity"),
        "_product": parse_key("product_id"),
        "_customer": parse_key("customer_id"),
    })
    df = mark_known(df, "_product", products, "product_id", "_known_product")
    df = mark_known(df, "_customer", customers, "customer_id", "_known_customer")
    df = _materialize(materialize, df, "orders_first")

    snap = cols + ["amount"]
    issues.append(log_found(
        df, "orders", "order_id", issue_if(~F.col("_known_product"), UNKNOWN_PRODUCT, snap),
        issue_if(F.col("_known_product") & ~F.col("_known_customer"), UNKNOWN_CUSTOMER, snap)))
    kept = df.where(F.col("_known_product") & F.col("_known_customer"))
    clean = kept.select(
        F.col("_key").alias("order_id"), F.col("_customer").alias("customer_id"),
        F.col("_product").alias("product_id"), "quantity", "unit_price", "amount", "currency",
        "order_timestamp", "status")
    return clean, _union(issues)


def clean_payments(raw: DataFrame, orders: DataFrame, already_seen: DataFrame | None = None,
                   materialize: Materialize = None) -> tuple[DataFrame, DataFrame]:
    """Amounts and times on every row, default method, first row per payment, order check.

    ``already_seen`` (column ``_key``) lists payment keys that earlier rows took.
    """
    cols = RAW_COLUMNS["payments"]
    df = raw.withColumns({"amount": parse_money("amount"), "_time": F.col("payment_timestamp"),
                          "payment_timestamp": parse_timestamp("payment_timestamp")})
    # An amount is logged with the time as it was received.
    issues = [log_found(
        df, "payments", "payment_id",
        issue_if(F.col("amount").isNull(), INVALID_AMOUNT, cols, payment_timestamp=F.col("_time")),
        issue_if(F.col("payment_timestamp").isNull(), INVALID_PAYMENT_TS, cols))]
    df = df.drop("_time")
    df = df.withColumn("payment_method", fill_default("payment_method", "unknown"))
    df = df.withColumn("_key", parse_key("payment_id"))
    df = _unseen(first_per_key(df, "_key"), already_seen)
    df = df.where(F.col("_key").isNotNull() & F.col("order_id").isNotNull())
    df = df.withColumn("_order_key", parse_key("order_id"))
    df = mark_known(df, "_order_key", orders, "order_id", "_known_order")
    df = _materialize(materialize, df, "payments_first")
    issues.append(log_issues(df, "payments", "payment_id", UNKNOWN_ORDER, ~F.col("_known_order"), cols))
    kept = df.where("_known_order")
    clean = kept.select(F.col("_key").alias("payment_id"), F.col("_order_key").alias("order_id"),
                        "payment_method", "amount", "currency", "payment_timestamp")
    return clean, _union(issues)


def clean_events(raw: DataFrame, customers: DataFrame,
                 materialize: Materialize = None) -> tuple[DataFrame, DataFrame]:
    """Drop events missing ids, parse times, log phantoms, drop unknown customers; no dedup."""
    cols = RAW_COLUMNS["events"]
    missing = F.col("event_id").isNull() | F.col("customer_id").isNull()
    issues = [log_issues(raw, "events", "event_id", MISSING_EVENT_IDS, missing, cols)]
    df = raw.where(~missing).withColumn("event_timestamp", parse_timestamp("event_timestamp"))
    df = mark_known(df.withColumn("_customer", parse_key("customer_id")), "_customer", customers, "customer_id",
                    "_known_customer")
    df = _materialize(materialize, df, "events_read")
    issues.append(log_found(
        df, "events", "event_id", issue_if(F.col("event_timestamp").isNull(), INVALID_EVENT_TS, cols),
        issue_if(F.col("_customer") == F.lit(PHANTOM_CUSTOMER_ID), PHANTOM_CUSTOMER, cols),
        issue_if(~F.col("_known_customer"), UNKNOWN_CUSTOMER, cols)))
    kept = df.where("_known_customer")
    clean = kept.select("event_id", "customer_id", "event_type", "event_timestamp", "product_id")
    return clean, _union(issues)


def clean_bundle(raw: dict[str, DataFrame], materialize: Materialize = None
                 ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Run the five cleaners; orders check against cleaned parents, payments against cleaned
    orders, so a rejected order also rejects its payments. Returns the cleaned tables and
    the combined issue log.

    ``materialize(frame, name)`` may write a frame to shared storage and return it read
    back. Each cleaner passes it the frame after its deduplication and parent checks, so a job
    that needs both the clean tables and the issue log computes every shuffle once.
    """
    customers, i1 = clean_customers(raw["customers"], materialize=materialize)
    products, i2 = clean_products(raw["products"], materialize=materialize)
    orders, i3 = clean_orders(raw["orders"], products, customers, materialize=materialize)
    payments, i4 = clean_payments(raw["payments"], orders, materialize=materialize)
    events, i5 = clean_events(raw["events"], customers, materialize)
    cleaned = {"customers": customers, "products": products, "orders": orders,
               "payments": payments, "events": events}
    return cleaned, _union([i1, i2, i3, i4, i5])


def issue_summary(issues: DataFrame) -> DataFrame:
    """Issue count per (source, issue) pair that occurs."""
    return issues.groupBy("source", "issue").agg(F.count(F.lit(1)).alias("issue_count"))


def _materialize(materialize: Materialize, df: DataFrame, name: str) -> DataFrame:
    return df if materialize is None else materialize(df, name)


def _unseen(df: DataFrame, already_seen: DataFrame | None) -> DataFrame:
    """Rows whose ``_key`` is not in ``already_seen`` (NULL matches NULL)."""
    if already_seen is None:
        return df
    seen = already_seen.select(F.col("_key").alias("__seen")).distinct()
    return df.join(seen, df["_key"].eqNullSafe(seen["__seen"]), "left_anti")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
