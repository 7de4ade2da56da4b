"""Single bad rows and short or disordered input must not lose or stop anything else."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.parse import line_amount
from tidemark.plans import forecasting, warehouse
from tidemark.plans.retail import top_products_by_orders

ORDER = ["customer_id", "product_id", "quantity", "unit_price", "currency", "order_timestamp", "status"]


def test_amounts_round_once_and_overflow_to_null(spark):
    rows = [("0.5", "0.0099999999"), ("9" * 20, "9" * 17), ("3", "1.115"), ("2000000000", "0.5"), ("x", "1")]
    df = spark.createDataFrame(rows, "q string, p string").select(line_amount("q", "p").alias("a"))
    assert [r.a for r in df.collect()] == [Decimal("0.00"), None, Decimal("3.35"), Decimal("1000000000.00"), None]


def test_overflowing_quantities_do_not_stop_the_report(spark):
    orders = spark.createDataFrame(
        [(1, 5, 2**62, "completed"), (2, 5, 2**62, "completed"), (3, 6, 1, "completed")],
        "order_id long, product_id long, quantity long, status string").withColumn(
        "amount", F.lit(1).cast("decimal(18,2)"))
    products = spark.createDataFrame(
        [(5, "a", "c"), (6, "b", "c")], "product_id long, product_name string, category string").withColumn(
        "price", F.lit(1).cast("decimal(18,2)"))
    got = top_products_by_orders({"fact_orders": orders, "dim_products": products}).collect()
    assert [(r.product_id, r.order_count, r.total_quantity_sold) for r in got] == [(5, 2, None), (6, 1, 1)]


def test_short_series_and_impossible_months_are_errors(spark, tmp_path):
    months = spark.range(20).select(
        F.expr("add_months(date'2020-01-01', cast(id as int))").alias("month"), F.col("id").alias("target"))
    with pytest.raises(Exception, match="shorter than 24 months"):
        forecasting.forecast_single_series(months).collect()
    (tmp_path / "m.csv").write_text("year,month,c1,cat1,target\n2020,13,1,1,5\n")
    with pytest.raises(Exception, match="impossible month 13"):
        forecasting.read_series_csv(spark, str(tmp_path / "m.csv")).collect()


def test_json_records_hold_decimals_as_text(spark, tmp_path):
    df = spark.sql("select cast(12.50 as decimal(18,2)) as amount")
    warehouse.write_json_records(df, f"{tmp_path}/j")
    assert spark.read.text(f"{tmp_path}/j").first()[0] == '{"amount":"12.50"}'
    assert warehouse.read_json_records(spark, f"{tmp_path}/j", "amount decimal(18,2)").first()[0] == Decimal("12.50")
