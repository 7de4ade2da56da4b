"""Warehouse load: constraints, set-aside rows, reruns, strict mode, restarts, hand-offs."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark import jobs
from tidemark.plans import quality, warehouse
from tidemark.session import work_dir
from tidemark.sources.landing import read_raw_bundle


def _tables(spark, target):
    return {t: Counter(tuple(r) for r in df.collect())
            for t, df in warehouse.read_warehouse(spark, target).items()}


def _bundle(spark):
    """A made-up cleaned bundle breaking every rule once."""
    T = dt.datetime(2024, 1, 1)
    c = spark.createDataFrame([(1, "A", None, None, None, T), (None, "B", None, None, None, T),
                               (2, "C", None, None, None, T), (2, "C2", None, None, None, T)],
                              quality.CLEAN_SCHEMAS["customers"])
    p = spark.createDataFrame([(10, "x", "c", Decimal("5.00"), "RUB", True),
                               (11, "y", "c", Decimal("9999999999.99"), "RUB", None)],
                              quality.CLEAN_SCHEMAS["products"])
    o = spark.createDataFrame([(100, 1, 10, 1, Decimal("5.00"), Decimal("5.00"), "RUB", T, "completed"),
                               (101, 1, 11, 1, Decimal("5.00"), Decimal("5.00"), "RUB", T, "completed"),
                               (102, 3, 12, 1, Decimal("5.00"), Decimal("5.00"), "RUB", T, "completed"),
                               (103, 2, 10, 1, Decimal("5.00"), Decimal("5.00"), "RUB", T, "completed")],
                              quality.CLEAN_SCHEMAS["orders"])
    pay = spark.createDataFrame([(1000, 100, "card", Decimal("5.00"), "RUB", T),
                                 (1001, 101, "card", Decimal("5.00"), "RUB", T),
                                 (1002, 999, "card", Decimal("5.00"), "RUB", T)],
                                quality.CLEAN_SCHEMAS["payments"])
    e = spark.createDataFrame([("1", "1", "view", T, None)], quality.CLEAN_SCHEMAS["events"])
    return {"dim_customers": c, "dim_products": p, "fact_orders": o, "fact_payments": pay,
            "fact_events": e}


def test_constraint_rules(spark):
    got = Counter(tuple(r) for r in warehouse.check_star_constraints(_bundle(spark)).collect())
    assert got == Counter([
        ("dim_customers", None, "null key"),
        ("dim_customers", "2", "duplicate key"),
        ("dim_customers", "2", "duplicate key"),
        ("dim_products", "11", "money overflow"),
        ("fact_orders", "102", "missing parent"),
        ("fact_payments", "1002", "missing parent"),
    ])


def test_set_aside_cascades_to_children(spark):
    tables = _bundle(spark)
    loadable, violations = warehouse.set_aside(tables, warehouse.check_star_constraints(tables))
    assert sorted(r.order_id for r in loadable["fact_orders"].collect()) == [100]
    assert sorted(r.payment_id for r in loadable["fact_payments"].collect()) == [1000]
    cascaded = sorted((r.table_name, r.row_key) for r in violations.collect()
                      if r.rule == warehouse.PARENT_SET_ASIDE)
    assert cascaded == [("fact_orders", "101"), ("fact_orders", "103"), ("fact_payments", "1001")]
    assert loadable["dim_products"].schema["price"].dataType.simpleString() == "decimal(10,2)"


def test_full_refresh_is_repeatable_and_restartable(spark):
    raw = read_raw_bundle(spark, data_dir("odd"))
    target = work_dir(spark, "t-wh")
    counts = sorted(tuple(r) for r in warehouse.run_etl(spark, raw, target, work_dir(spark, "t-run")).collect())
    first = _tables(spark, target)
    warehouse.run_etl(spark, raw, target, work_dir(spark, "t-run"))
    assert _tables(spark, target) == first

    other = work_dir(spark, "t-wh")

    class Stop(RuntimeError):
        pass

    def stop_after_three(table, seen=[]):
        seen.append(table)
        if len(seen) == 3:
            raise Stop(table)

    run = work_dir(spark, "t-run")
    with pytest.raises(Stop):
        warehouse.run_etl(spark, raw, other, run, after_write=stop_after_three)
    again = sorted(tuple(r) for r in warehouse.run_etl(spark, raw, other, run, resume=True).collect())
    assert again == counts
    assert _tables(spark, other) == first


def test_strict_load_leaves_tables_untouched_on_violations(spark):
    target = work_dir(spark, "t-wh")
    warehouse.create_star_schema(spark, target)
    before = _tables(spark, target)
    with pytest.raises(warehouse.ConstraintViolation):
        warehouse.run_etl(spark, read_raw_bundle(spark, data_dir("sf0.01")), target,
                          work_dir(spark, "t-run"), strict=True)
    assert _tables(spark, target) == before
    violations = spark.read.parquet(warehouse.table_location(target, "violations"))
    assert violations.count() > 0


def test_json_handoff_loses_nothing(spark):
    cleaned, _ = quality.clean_bundle(read_raw_bundle(spark, data_dir("odd")))
    rows = warehouse.json_handoff(spark, cleaned, work_dir(spark, "t-handoff")).collect()
    assert len(rows) == 5
    assert all(r.identical and r.rows_written == r.rows_read for r in rows)


def test_json_handoff_compares_the_rows_in_one_grouping(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "product_id bigint, product_name string").selectExpr(
        "*", "'c' AS category", "cast(1.5 AS decimal(18,2)) AS price", "'RUB' AS currency", "true AS is_active")
    same = warehouse.json_handoff(spark, {"products": rows}, work_dir(spark, "t-handoff"))
    assert [tuple(r) for r in same.collect()] == [("dim_products", 3, 3, True)]
    assert "Generate" not in same._jdf.queryExecution().toString()
    read = warehouse.read_json_records
    # One of two equal rows is lost and another row doubled.
    monkeypatch.setattr(warehouse, "read_json_records", lambda *a: (
        lambda df: df.distinct().unionByName(df.where("product_id = 2")))(read(*a)))
    changed = warehouse.json_handoff(spark, {"products": rows}, work_dir(spark, "t-handoff"))
    assert [tuple(r) for r in changed.collect()] == [("dim_products", 3, 3, False)]


def test_issue_log_overwrites_and_keeps_text_readable(spark):
    _, issues = quality.clean_bundle(read_raw_bundle(spark, data_dir("odd")))
    path = work_dir(spark, "t-log")
    warehouse.write_issue_log(issues, path)
    warehouse.write_issue_log(issues, path)
    flat = lambda df: df.withColumn("data", F.array_sort(F.map_entries("data")))
    back = flat(warehouse.read_issue_log(spark, path))
    assert back.count() == issues.count()
    assert back.exceptAll(flat(issues)).count() == 0
    text = "".join(open(f, encoding="utf-8").read()
                   for f in glob.glob(path.replace("file:", "") + "/*.json"))
    assert "—" in text and "\\u2014" not in text


def test_stage_counts_add_up(spark):
    raw = read_raw_bundle(spark, data_dir("odd"))
    target, run = work_dir(spark, "t-wh"), work_dir(spark, "t-run")
    warehouse.run_etl(spark, raw, target, run)
    rows = {r.source: r for r in warehouse.stage_row_counts(raw, run, target).collect()}
    assert set(rows) == {"customers", "products", "orders", "payments", "events"}
    for r in rows.values():
        assert r.read_rows >= r.clean_rows >= r.loaded_rows
    assert rows["events"].clean_rows == rows["events"].loaded_rows


def test_lasting_warehouse_is_refreshed_in_place_and_read_by_reports(spark):
    place = work_dir(spark, "lasting")
    spark.conf.set(jobs.WAREHOUSE_SETTING, place)
    try:
        first = Counter(tuple(r) for r in jobs.retail_etl_full_refresh(spark, data_dir("sf0.001")).collect())
        jobs.retail_etl_full_refresh(spark, data_dir("odd"))
        loaded = _tables(spark, place)
        again = Counter(tuple(r) for r in jobs.retail_etl_full_refresh(spark, data_dir("odd")).collect())
        assert _tables(spark, place) == loaded and again != first
        # The reports need no input tables once the warehouse is loaded.
        report = jobs.order_status_by_month(spark, f"{place}/no-such-tables").collect()
        assert report
    finally:
        spark.conf.unset(jobs.WAREHOUSE_SETTING)


def test_load_modes(spark):
    path = f"{work_dir(spark, 't-load')}/table"
    rows = spark.createDataFrame([(1, "a", Decimal("1.50")), (1, "a", None)], "id bigint, name string, price decimal(9,2)")

    def stored():
        return Counter(tuple(r) for r in spark.read.parquet(path).select("id", "name", "price").collect())

    once = Counter(tuple(r) for r in rows.collect())
    warehouse.load_table(rows, path, "fail")
    with pytest.raises(AnalysisException):
        warehouse.load_table(rows, path, "fail")
    assert stored() == once
    warehouse.load_table(rows.select("price", "name", F.col("id").cast("int").alias("id")), path)
    assert stored() == once + once
    with pytest.raises(ValueError, match="columns"):
        warehouse.load_table(rows.drop("name"), path)
    with pytest.raises(ValueError, match="unknown load mode"):
        warehouse.load_table(rows, path, "upsert")
    warehouse.load_table(rows, path, "replace")
    assert stored() == once


def test_strict_job_raises(spark):
    target = work_dir(spark, "t-strict-job")
    with pytest.raises(warehouse.ConstraintViolation):
        jobs.strict_load(spark, data_dir("odd"), target)
    assert all(df.count() == 0 for df in warehouse.read_warehouse(spark, target).values())
