"""Distributed equal-count buckets against SQL NTILE."""

from __future__ import annotations

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.ranking import global_ntile, top_one_per_group


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(0, 6), min_size=1, max_size=39), st.sampled_from([1, 3, 5, 7]))
def test_global_ntile_matches_sql_ntile(spark, values, k):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id bigint, v bigint").repartition(3)
    got = {r.id: r.bucket for r in global_ntile(df, [F.desc("v"), F.asc("id")], k).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE t(id BIGINT, v BIGINT)")
    con.executemany("INSERT INTO t VALUES (?, ?)", rows)
    want = dict(con.sql(f"SELECT id, ntile({k}) OVER (ORDER BY v DESC, id) FROM t").fetchall())
    assert got == want


def test_top_one_per_group_breaks_ties_by_score_order(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 5), ("a", 3, 4), ("b", 9, 1)],
                               "g string, id bigint, s bigint")
    best = {r.g: r.id for r in top_one_per_group(df, ["g"], [F.col("s"), -F.col("id")], ["id"]).collect()}
    assert best == {"a": 1, "b": 9}
