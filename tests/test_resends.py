"""Changes in re-sent rows against a plain loop, on small made-up rows."""

from __future__ import annotations

import random

import pytest

from tidemark.plans import resends


@pytest.mark.parametrize("block_rows", [7, 1_000_000])
def test_changes_follow_row_order(spark, block_rows):
    pick = random.Random(4)
    rows = [(pick.choice(["1", "1", "1.0", "2", "x", None]), pick.choice(["new", "New", "paid", None]),
             pick.choice(["5", "5 ", None]), i) for i in range(120)]
    rows += [(*rows[-1][:3], 120)]
    ids, last, want = {"1": 1, "1.0": 1, "2": 2}, {}, set()
    for key, status, amount, at in rows:
        if key in ids:
            new = {"status": status, "amount": amount}
            want |= {(ids[key], at, c, last[ids[key]][c], new[c]) for c in new
                     if ids[key] in last and last[ids[key]][c] != new[c]}
            last[ids[key]] = new
    table = spark.createDataFrame(rows, "order_id string, status string, amount string, row_order bigint").repartition(3)
    got = resends.changed_values(table, "order_id", block_rows).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
