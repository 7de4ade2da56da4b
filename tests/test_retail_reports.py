"""Retail reports over a loaded warehouse, against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from conftest import data_dir
from sqlcheck import assert_same, duck_over
from tidemark.plans import retail, retail_sql, warehouse
from tidemark.session import work_dir
from tidemark.sources.landing import read_raw_bundle

REPORTS = {
    "top_customers_by_spend": retail_sql.TOP_CUSTOMERS_BY_SPEND_SQL,
    "monthly_revenue": retail_sql.MONTHLY_REVENUE_SQL,
    "monthly_revenue_by_category": retail_sql.MONTHLY_REVENUE_BY_CATEGORY_SQL,
    "top_products_by_orders": retail_sql.TOP_PRODUCTS_BY_ORDERS_SQL,
    "latest_event_per_customer": retail_sql.LATEST_EVENT_PER_CUSTOMER_SQL,
    "top_buyers_last_activity": retail_sql.TOP_BUYERS_LAST_ACTIVITY_SQL,
    "customers_without_orders": retail_sql.CUSTOMERS_WITHOUT_ORDERS_SQL,
    "payment_order_reconciliation": retail_sql.PAYMENT_ORDER_RECONCILIATION_SQL,
    "order_status_by_month": retail_sql.ORDER_STATUS_BY_MONTH_SQL,
    "customer_activity_summary": retail_sql.CUSTOMER_ACTIVITY_SUMMARY_SQL,
    "event_type_counts_by_month": retail_sql.EVENT_TYPE_COUNTS_BY_MONTH_SQL,
    "payment_method_mix": retail_sql.PAYMENT_METHOD_MIX_SQL,
    "purchase_funnel_by_month": retail_sql.PURCHASE_FUNNEL_BY_MONTH_SQL,
    "customer_first_order_cohorts": retail_sql.CUSTOMER_FIRST_ORDER_COHORTS_SQL,
    "payment_settlement_by_month": retail_sql.PAYMENT_SETTLEMENT_BY_MONTH_SQL,
}

_LOADED = {}


def _warehouse(spark, folder):
    if folder not in _LOADED:
        target = work_dir(spark, "test-warehouse")
        warehouse.run_etl(spark, read_raw_bundle(spark, data_dir(folder)), target,
                          work_dir(spark, "test-run"))
        _LOADED[folder] = target
    return _LOADED[folder]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, folder, name):
    target = _warehouse(spark, folder)
    w = warehouse.read_warehouse(spark, target)
    con = duck_over(target.replace("file:", "", 1))
    assert_same(getattr(retail, name)(w), con, REPORTS[name])


def test_report_book_holds_every_report_in_order(spark):
    target = _warehouse(spark, "sf0.01")
    w = warehouse.read_warehouse(spark, target)
    pages = {}
    for r in retail.report_book(w).orderBy("report", "position").collect():
        pages.setdefault(r.report, []).append(tuple(r)[1:])
    columns = {
        "top_customers_by_spend": ("customer_id", None, "total_amount", None),
        "monthly_revenue": ("year_month", "order_count", "revenue", None),
        "top_products_by_orders": ("product_id", "order_count", "total_revenue", None),
        "top_buyers_last_activity": ("customer_id", "purchase_count", None, "last_activity_date"),
        "customers_without_orders": ("customer_id", None, None, "created_at"),
    }
    assert pages.keys() == columns.keys()
    for name, (subject, *values) in columns.items():
        rows = getattr(retail, name)(w).collect()
        assert pages[name] == [(i, str(r[subject]), *(v and r[v] for v in values)) for i, r in enumerate(rows, 1)]


def test_report_book_needs_every_warehouse_table(spark):
    empty = work_dir(spark, "t-no-warehouse")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        retail.report_book(warehouse.read_warehouse(spark, empty))


def _funnel(spark, events):
    rows = [(str(i), who, kind, dt.datetime(2024, 1, 1) + dt.timedelta(days=day), None)
            for i, (who, kind, day) in enumerate(events)]
    df = spark.createDataFrame(rows, warehouse.WAREHOUSE_SCHEMAS["fact_events"])
    return [tuple(r) for r in retail.purchase_funnel_by_month({"fact_events": df}).orderBy("year_month").collect()]


def test_funnel_steps_count_in_order_only(spark):
    bought = [("1", "view", 5), ("1.0", "add_to_cart", 5), ("1", "purchase", 5)]
    cart_first = [("2", "add_to_cart", 1), ("2", "view", 2), ("2", "purchase", 3)]
    late_cart = [("3", "view", 1), ("3", "purchase", 2), ("3", "add_to_cart", 40)]
    never_viewed = [("4", "add_to_cart", 1), ("4", "purchase", 2), ("4", "View", 1)]
    second_month = [("5", "view", 40), ("5", "view", 60)]
    everything = bought + cart_first + late_cart + never_viewed + second_month
    assert _funnel(spark, everything) == _funnel(spark, everything * 2) == [("2024-01", 3, 2, 1), ("2024-02", 1, 0, 0)]


def test_lazy_warehouse_equals_loaded_one(spark):
    raw = read_raw_bundle(spark, data_dir("odd"))
    lazy = warehouse.warehouse_frames(raw)
    loaded = warehouse.read_warehouse(spark, _warehouse(spark, "odd"))
    for table in warehouse.WAREHOUSE_SCHEMAS:
        assert lazy[table].exceptAll(loaded[table]).count() == 0
        assert loaded[table].exceptAll(lazy[table]).count() == 0
