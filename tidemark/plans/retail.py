"""Retail reports over the loaded warehouse.

``w`` maps table names (``dim_customers``, ``dim_products``, ``fact_orders``,
``fact_payments``, ``fact_events``) to DataFrames, either read from a loaded warehouse
(:func:`tidemark.plans.warehouse.read_warehouse`) or built lazily from the exports
(:func:`tidemark.plans.warehouse.warehouse_frames`).

An order "counts" unless its status is NULL or exactly ``cancelled``: case and spaces
matter, so ``Cancelled`` counts. Money sums widen to ``decimal(20,2)``. Descending money
orders put NULL first, as relational databases do by default. Every top-k adds the entity id as a
tie-breaker so results are deterministic. Aggregation always happens before joins to the
dimensions, and the hot customer and product are absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_key, year_month
from tidemark.operators.ranking import global_positions

EXCLUDED_STATUS = "cancelled"


def counted(status: str = "status") -> Column:
    """Orders that count: status present and not exactly the excluded text."""
    return F.col(status).isNotNull() & (F.col(status) != F.lit(EXCLUDED_STATUS))


def top_customers_by_spend(w: dict[str, DataFrame], k: int = 10) -> DataFrame:
    spend = (w["fact_orders"].where(counted()).groupBy("customer_id")
             .agg(F.sum("amount").alias("total_amount")))
    joined = spend.join(w["dim_customers"].select("customer_id", "full_name"), "customer_id")
    return (joined.orderBy(F.col("total_amount").desc_nulls_first(), F.asc("customer_id"))
            .limit(k).select("customer_id", "full_name", "total_amount"))


def monthly_revenue(w: dict[str, DataFrame]) -> DataFrame:
    orders = w["fact_orders"].where(counted() & F.col("order_timestamp").isNotNull())
    return (orders.groupBy(year_month("order_timestamp").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("revenue"))
            .orderBy("year_month"))


def monthly_revenue_by_category(w: dict[str, DataFrame]) -> DataFrame:
    orders = w["fact_orders"].where(counted() & F.col("order_timestamp").isNotNull())
    per_product = (orders.groupBy(year_month("order_timestamp").alias("year_month"), "product_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    joined = per_product.join(w["dim_products"].select("product_id", "category"), "product_id")
    return (joined.groupBy("year_month", "category")
            .agg(F.sum("n").alias("order_count"), F.sum("s").cast("decimal(20,2)").alias("revenue")))


def top_products_by_orders(w: dict[str, DataFrame], k: int = 10) -> DataFrame:
    per_product = (w["fact_orders"].where(counted()).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("order_count"),
                        F.try_sum("quantity").alias("total_quantity_sold"),
                        F.sum("amount").alias("total_revenue")))
    products = w["dim_products"].select("product_id", "product_name", "category", "price")
    joined = per_product.join(products, "product_id")
    return (joined.orderBy(F.desc("order_count"), F.asc("product_id")).limit(k)
            .select("product_id", "product_name", "category", "price", "order_count",
                    "total_quantity_sold", "total_revenue"))


def latest_event_per_customer(w: dict[str, DataFrame]) -> DataFrame:
    """Per customer key in the events: event count, latest time and the type at that time.

    Ties at the latest time go to the greatest event id text, then the greatest type. The
    whole choice is one ``max`` over a struct, combined on the map side.
    """
    events = w["fact_events"].withColumn("_customer", parse_key("customer_id")) \
        .where(F.col("_customer").isNotNull())
    latest = F.max(F.when(F.col("event_timestamp").isNotNull(),
                          F.struct("event_timestamp", "event_id", "event_type")))
    agg = events.groupBy("_customer").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.max("event_timestamp").alias("last_activity_date"),
        latest.alias("__latest"))
    return agg.select(F.col("_customer").alias("customer_id"), "event_count",
                      "last_activity_date", F.col("__latest.event_type").alias("last_event_type"))


def top_buyers_last_activity(w: dict[str, DataFrame], k: int = 5) -> DataFrame:
    purchases = (w["fact_orders"].where(counted()).groupBy("customer_id")
                 .agg(F.count(F.lit(1)).alias("purchase_count")))
    top = (purchases.join(w["dim_customers"].select("customer_id", "full_name"), "customer_id")
           .orderBy(F.desc("purchase_count"), F.asc("customer_id")).limit(k))
    # The top-k side holds at most k rows, so broadcasting it is bounded by construction.
    events = w["fact_events"].withColumn("_customer", parse_key("customer_id")) \
        .join(F.broadcast(top.select(F.col("customer_id").alias("_customer"))), "_customer",
              "left_semi")
    activity = latest_event_per_customer({**w, "fact_events": events.drop("_customer")})
    out = top.join(activity.select("customer_id", "last_activity_date", "last_event_type"),
                   "customer_id", "left")
    return (out.orderBy(F.desc("purchase_count"), F.asc("customer_id"))
            .select("customer_id", "full_name", "purchase_count", "last_activity_date",
                    "last_event_type"))


def customers_without_orders(w: dict[str, DataFrame]) -> DataFrame:
    """Customers with no order of any status; a cancelled order still counts as one."""
    lonely = w["dim_customers"].join(w["fact_orders"].select("customer_id").distinct(), "customer_id",
                                     "left_anti")
    return lonely.orderBy(F.col("created_at").desc_nulls_first(), F.asc("customer_id"))


def payment_order_reconciliation(w: dict[str, DataFrame]) -> DataFrame:
    paid = (w["fact_payments"].groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").alias("paid_amount")))
    orders = w["fact_orders"].select("order_id", "status", F.col("amount").alias("order_amount"))
    joined = orders.join(paid, "order_id", "left")
    return joined.select(
        "order_id", "status", "order_amount",
        F.coalesce(F.col("payment_count"), F.lit(0)).cast("bigint").alias("payment_count"),
        "paid_amount",
        (F.col("paid_amount") == F.col("order_amount")).alias("settled"))


def order_status_by_month(w: dict[str, DataFrame]) -> DataFrame:
    return (w["fact_orders"]
            .groupBy(year_month("order_timestamp").alias("year_month"), "status")
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("amount_total")))


def customer_activity_summary(w: dict[str, DataFrame]) -> DataFrame:
    orders = (w["fact_orders"].where(counted()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("total_amount")))
    events = (w["fact_events"].withColumn("customer_id", parse_key("customer_id"))
              .where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("event_count"),
                   F.max("event_timestamp").alias("last_activity_date")))
    base = w["dim_customers"].select("customer_id", "full_name")
    joined = base.join(orders, "customer_id", "left").join(events, "customer_id", "left")
    return joined.select(
        "customer_id", "full_name",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        F.col("total_amount").cast("decimal(20,2)").alias("total_amount"),
        F.coalesce(F.col("event_count"), F.lit(0)).cast("bigint").alias("event_count"),
        "last_activity_date")


def event_type_counts_by_month(w: dict[str, DataFrame]) -> DataFrame:
    return (w["fact_events"]
            .groupBy(year_month("event_timestamp").alias("year_month"), "event_type")
            .agg(F.count(F.lit(1)).alias("event_count")))


def payment_method_mix(w: dict[str, DataFrame]) -> DataFrame:
    return (w["fact_payments"].groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").alias("amount_total")))


def payment_settlement_by_month(w: dict[str, DataFrame]) -> DataFrame:
    """Per month of dated, counted orders: how many orders, how many are fully paid, and
    the settled share. An order is settled when its payments sum exactly to its amount;
    orders without payments or with a NULL amount are unsettled."""
    rec = payment_order_reconciliation(w).select("order_id", "settled")
    orders = w["fact_orders"].where(counted() & F.col("order_timestamp").isNotNull()) \
        .select("order_id", year_month("order_timestamp").alias("year_month"))
    joined = orders.join(rec, "order_id")
    out = joined.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.coalesce(F.col("settled"), F.lit(False)).cast("bigint")).alias("settled_count"))
    return out.withColumn("settled_share", F.col("settled_count") / F.col("order_count")) \
        .orderBy("year_month")


def report_book(w: dict[str, DataFrame]) -> DataFrame:
    """The five standing reports in one table, each in its own order from position 1.

    The first four are short whatever the warehouse holds, so one window numbers each of them.
    Customers without orders can be most of all customers and are numbered partition by partition.
    """
    def page(report: str, df: DataFrame, subject: str, orders=None, amount=None, moment=None) -> DataFrame:
        def value(name, kind):
            return (F.lit(None) if name is None else F.col(name)).cast(kind)

        return df.select(F.lit(report).alias("report"), "position", F.col(subject).cast("string").alias("subject"),
                         value(orders, "bigint").alias("order_count"), value(amount, "decimal(20,2)").alias("amount"),
                         value(moment, "timestamp_ntz").alias("moment"))

    def numbered(df: DataFrame, *order: Column) -> DataFrame:
        return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))

    lonely = global_positions(customers_without_orders(w).select("customer_id", "created_at"),
                              [F.col("created_at").desc_nulls_first(), F.asc("customer_id")])
    return reduce(DataFrame.unionByName, [
        page("top_customers_by_spend",
             numbered(top_customers_by_spend(w), F.col("total_amount").desc_nulls_first(), F.asc("customer_id")),
             "customer_id", amount="total_amount"),
        page("monthly_revenue", numbered(monthly_revenue(w), F.asc("year_month")), "year_month", "order_count",
             "revenue"),
        page("top_products_by_orders",
             numbered(top_products_by_orders(w), F.desc("order_count"), F.asc("product_id")),
             "product_id", "order_count", "total_revenue"),
        page("top_buyers_last_activity",
             numbered(top_buyers_last_activity(w), F.desc("purchase_count"), F.asc("customer_id")),
             "customer_id", "purchase_count", moment="last_activity_date"),
        page("customers_without_orders", lonely.withColumn("position", F.col("position") + 1), "customer_id",
             moment="created_at"),
    ])


def purchase_funnel_by_month(w: dict[str, DataFrame]) -> DataFrame:
    """Customers by month of their first product view, and how many went on to cart and purchase.

    A step counts at or after the one before it, whatever the product. A customer bought if their
    last purchase is not before their first cart after the view, so besides that cart only a first
    and a last time per customer are needed, which are combined inside the map tasks.
    """
    events = w["fact_events"].where(F.col("event_timestamp").isNotNull()).select(
        parse_key("customer_id").alias("customer_id"), "event_type", F.col("event_timestamp").alias("at")) \
        .where(F.col("customer_id").isNotNull())
    ends = events.where(F.col("event_type").isin("view", "purchase")).groupBy("customer_id").agg(
        F.min(F.when(F.col("event_type") == "view", F.col("at"))).alias("viewed"),
        F.max(F.when(F.col("event_type") == "purchase", F.col("at"))).alias("last_purchase")) \
        .where(F.col("viewed").isNotNull())
    carts = (events.where(F.col("event_type") == "add_to_cart").join(ends.select("customer_id", "viewed"), "customer_id")
             .where(F.col("at") >= F.col("viewed")).groupBy("customer_id").agg(F.min("at").alias("carted")))
    return (ends.join(carts, "customer_id", "left").groupBy(year_month("viewed").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("viewers"), F.count("carted").alias("carted"),
                 F.count_if(F.col("last_purchase") >= F.col("carted")).alias("buyers")))


def customer_first_order_cohorts(w: dict[str, DataFrame]) -> DataFrame:
    """Per month of first order and later month: how many of those customers ordered again.

    Orders are first reduced to one row per customer and month, so what a customer's window sees is
    bounded by the time span.
    """
    month = F.year("order_timestamp") * 12 + F.month("order_timestamp")
    active = (w["fact_orders"].where(counted() & F.col("order_timestamp").isNotNull())
              .select("customer_id", month.alias("m"), year_month("order_timestamp").alias("order_month")).distinct())
    first = F.min(F.struct("m", "order_month")).over(Window.partitionBy("customer_id"))
    active = active.withColumn("first", first)
    rows = active.groupBy(F.col("first.order_month").alias("cohort_month"), "order_month",
                          (F.col("m") - F.col("first.m")).cast("int").alias("months_later")) \
        .agg(F.count(F.lit(1)).alias("active_customers"))
    # Every customer of a cohort is active in its first month.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return rows.withColumn("cohort_customers", size).select(
        "cohort_month", "order_month", "months_later", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("repeat_rate"))


def _latest_before(orders: DataFrame, events: DataFrame, keys: list[str]) -> DataFrame:
    """``order_id, latest``: the greatest ``event`` of the same keys at or before each order's time.

    ``event`` is a struct that starts with its time. Orders and events are put in order within
    a day only; earlier days are represented by their latest event. So even a customer with a
    large part of all events is spread over the days.
    """
    rows = orders.select(*keys, "at", "order_id", F.lit(None).cast(events.schema["event"].dataType).alias("event")) \
        .unionByName(events.select(*keys, "at", F.lit(None).cast("bigint").alias("order_id"), "event")) \
        .dropna(subset=[*keys, "at"]).withColumn("day", F.to_date("at"))
    earlier_days = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*keys, "day").agg(F.max("event").alias("event")) \
        .select(*keys, "day", F.max("event").over(earlier_days).alias("carried"))
    same_day = Window.partitionBy(*keys, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("latest", F.max("event").over(same_day)).where("order_id IS NOT NULL") \
        .join(carried, [*keys, "day"]).select("order_id", F.coalesce("latest", "carried").alias("latest"))


# Orders and events of one customer that a task puts in order at once; those of busier customers are
# spread over the days.
BUSY_ROWS = 100_000


def order_last_touch(w: dict[str, DataFrame], busy_rows: int = BUSY_ROWS) -> DataFrame:
    """What each order's customer last did on the site before it, and when they last looked at
    the ordered product.

    Events at the order's own time count. At equal times the greatest event id text wins, then
    the greatest type. Orders without a time or an earlier event have NULLs.

    All rows of a customer meet in one task, which answers both questions after one shuffle. Customers
    with more than ``busy_rows`` rows, of whom there can only be few, go through :func:`_latest_before`.
    """
    orders = w["fact_orders"].select("order_id", "customer_id", "product_id", F.col("order_timestamp").alias("at"))
    events = w["fact_events"].select(
        parse_key("customer_id").alias("customer_id"), parse_key("product_id").alias("product_id"),
        F.col("event_timestamp").alias("at"), F.struct("event_timestamp", "event_id", "event_type").alias("event"))
    rows = orders.withColumn("event", F.lit(None).cast(events.schema["event"].dataType)) \
        .unionByName(events.withColumn("order_id", F.lit(None).cast("bigint")))
    busy = [r.customer_id for r in rows.where("customer_id IS NOT NULL").groupBy("customer_id").count()
            .where(F.col("count") > busy_rows).select("customer_id").collect()]
    is_busy = F.coalesce(F.col("customer_id").isin(busy), F.lit(False))

    so_far = [Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
              for keys in (["customer_id"], ["customer_id", "product_id"])]
    counts = F.col("event").isNotNull() & F.col("customer_id").isNotNull() & F.col("at").isNotNull()
    found = rows.where(~is_busy) \
        .withColumn("last", F.max(F.when(counts, F.col("event"))).over(so_far[0])) \
        .withColumn("seen", F.max(F.when(counts & F.col("product_id").isNotNull(), F.col("at"))).over(so_far[1])) \
        .where("event IS NULL").select("order_id", "last", "seen")
    if busy:
        orders, events = orders.where(is_busy), events.where(is_busy & F.col("at").isNotNull())
        last = _latest_before(orders, events, ["customer_id"]).withColumnRenamed("latest", "last")
        seen = _latest_before(orders, events, ["customer_id", "product_id"]) \
            .select("order_id", F.col("latest.event_timestamp").alias("seen"))
        found = found.unionByName(
            orders.select("order_id").join(last, "order_id", "left").join(seen, "order_id", "left"))
    return found.select(
        "order_id", F.col("last.event_timestamp").alias("last_event_time"),
        F.col("last.event_type").alias("last_event_type"), F.col("seen").alias("last_product_event_time"))
