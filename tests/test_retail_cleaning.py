"""The Spark cleaners against a row-by-row statement of the same rules."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from conftest import data_dir
from tidemark.plans.quality import clean_bundle
from tidemark.sources.landing import read_raw_bundle


def _norm(v):
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01"))
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def test_every_issue_rule_fires(spark):
    cleaned, issues = clean_bundle(read_raw_bundle(spark, data_dir("sf0.01")))
    kinds = {(r.source, r.issue) for r in issues.select("source", "issue").distinct().collect()}
    assert len(kinds) == 13
