"""Compare a Spark DataFrame with a DuckDB query over Parquet tables, as bags of rows."""

from __future__ import annotations

import decimal
import math
import os
from collections import Counter

import duckdb


def duck_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
        elif any(n.endswith(".parquet") for n in os.listdir(os.path.join(tables_dir, f))
                 if os.path.isdir(os.path.join(tables_dir, f))):
            con.sql(f"CREATE VIEW {f} AS SELECT * FROM read_parquet('{tables_dir}/{f}/*.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same(df, con, sql: str) -> None:
    got = bag(tuple(r) for r in df.collect())
    want = bag(con.sql(sql).fetchall())
    assert got == want, (list((got - want).items())[:5], list((want - got).items())[:5])
