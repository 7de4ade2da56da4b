"""Plan shape: built-in expressions everywhere except the two Python stages, aggregation
before exchanges, and no unbounded single-partition windows."""

from __future__ import annotations

import pytest

from conftest import data_dir
from tidemark.plans import music, quality, retail, warehouse
from tidemark.sources.landing import read_music, read_raw_bundle

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["genre_region_listens", "top_album_per_genre", "region_top_songs",
                                  "monthly_listens_by_region", "unplayed_songs"])
def test_music_plans_stay_in_the_jvm(spark, name):
    plan = _plan(getattr(music, name)(read_music(spark, data_dir("sf0.001"))))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "partial_count" in plan or "partial_" in plan or "LeftAnti" in plan


def test_cleaning_and_reports_stay_in_the_jvm(spark):
    raw = read_raw_bundle(spark, data_dir("sf0.001"))
    cleaned, issues = quality.clean_bundle(raw)
    w = warehouse.warehouse_frames(raw)
    frames = list(cleaned.values()) + [issues, retail.top_buyers_last_activity(w),
                                       retail.customer_activity_summary(w)]
    for df in frames:
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_region_top_songs_limits_before_the_shuffle(spark):
    plan = _plan(music.region_top_songs(read_music(spark, data_dir("sf0.001"))))
    assert "WindowGroupLimit" in plan and "Partial" in plan
