"""Look-alike name grouping and duplicate product pairs."""

from __future__ import annotations

from tidemark.operators.matching import dedup_homoglyph_names, duplicate_pairs


def test_homoglyph_groups(spark):
    # Names made up for this test. Latin letters that look Cyrillic are written as escapes.
    rows = [
        ("14", "Оксана Роева"),
        ("11", "\x4fксан\x61 Роев\x61"),
        ("12", "\tОксана \x50о\x65ва "),
        ("20", "Тарас"),
        ("19", "\x54\x61р\x61с"),
        ("31", "Тарасов"),
        ("40", None),
        ("n/a", "Тарас"),
    ]
    df = spark.createDataFrame(rows, "customer_id string, full_name string")
    got = {r.id: (r.new_id, r.name_cleaned) for r in dedup_homoglyph_names(df).collect()}
    assert got == {11: (11, "Оксана Роева"), 12: (11, "Оксана Роева"), 14: (11, "Оксана Роева"),
                   19: (19, "Тарас"), 20: (19, "Тарас"), 31: (31, "Тарасов"), 40: (None, None)}


def test_duplicate_pairs(spark):
    # Products made up for this test: one sold under three ids, and near misses of it.
    rows = [("90", "Kettle K2", "kitchen"), ("7", "Kettle K2", "kitchen"), ("55", "Kettle K2", "kitchen"),
            ("7", "Kettle K2", "kitchen"), ("8", "Kettle K2", "camping"), ("9", "kettle K2", "kitchen"),
            ("10", None, "kitchen"), ("11", None, "kitchen"), ("12", "Kettle K2", None)]
    df = spark.createDataFrame(rows, "product_id string, product_name string, category string")
    assert sorted(tuple(r) for r in duplicate_pairs(df).collect()) == [
        (7, 55, "kitchen"), (7, 90, "kitchen"), (55, 90, "kitchen")]


def test_pair_count_law(spark):
    g = 9
    rows = [(str(i), "Same", "cat") for i in range(g)] * 2
    df = spark.createDataFrame(rows, "product_id string, product_name string, category string")
    assert duplicate_pairs(df).count() == g * (g - 1) // 2
