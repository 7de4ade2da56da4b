"""Holt-Winters smoothing against a plain-Python recursion, and the monthly series jobs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.operators import smoothing
from tidemark.plans import forecasting
from tidemark.sources.landing import read_music


def python_fold(y, alpha=0.3, beta=0.1, gamma=0.2):
    l = sum(y[:12]) / 12
    b = (sum(y[12:24]) / 12 - l) / 12
    s = [v - l for v in y[:12]]
    sse = 0.0
    for t, yt in enumerate(y):
        e = yt - (l + b + s[t % 12])
        l, b = l + b + alpha * e, b + alpha * beta * e
        s[t % 12] += gamma * e
        sse += e * e
    n = len(y)
    return sse, [l + h * b + s[(n + h - 1) % 12] for h in range(1, 13)]


def _series(spark, values, start=dt.date(2020, 1, 1), key="a"):
    rows = []
    for i, v in enumerate(values):
        y, m = divmod(start.month - 1 + i, 12)
        rows.append((key, dt.date(start.year + y, m + 1, 1), None if v is None else float(v)))
    df = spark.createDataFrame(rows, "k string, month date, v double")
    return smoothing.series_arrays(df, ["k"], "month", "v")


def test_fixed_fold_matches_python(spark):
    y = [100 + 3 * i + 20 * math.sin(i * math.pi / 6) + (i % 5) for i in range(41)]
    model = smoothing.holt_winters_fixed(_series(spark, y)).collect()[0]
    sse, fc = python_fold(y)
    assert model.sse == pytest.approx(sse, rel=1e-9)
    got = [r.forecast for r in smoothing.forecast(smoothing.holt_winters_fixed(_series(spark, y)), ["k"])
           .orderBy("h").collect()]
    assert got == pytest.approx(fc, rel=1e-9)


def test_fit_is_consistent_and_no_worse_than_defaults(spark):
    y = [50 + 0.5 * i + 10 * ((i % 12) in (5, 6, 7)) + ((7 * i) % 3) for i in range(60)]
    fit = smoothing.holt_winters_fit(_series(spark, y), ["k"]).collect()[0]
    assert 0 <= fit.alpha <= 1 and 0 <= fit.beta <= 1 and 0 <= fit.gamma <= 1
    sse_at_fit, _ = python_fold(y, fit.alpha, fit.beta, fit.gamma)
    assert fit.sse == pytest.approx(sse_at_fit, rel=1e-6)
    assert fit.sse <= python_fold(y)[0] + 1e-9


PATTERN = [50, -30, 80, 0, 20, -60, 40, 10, -20, 70, -40, -120]


def _line_and_season(n):
    return [300 + 10 * i + PATTERN[i % 12] for i in range(n)]


@pytest.mark.parametrize("months", [24, 30, 36, 48])
def test_exact_trend_and_season_is_recovered(spark, months):
    whole = _line_and_season(months + 12)
    fit = smoothing.holt_winters_fit(_series(spark, whole[:months]), ["k"])
    fc = [r.forecast for r in smoothing.forecast(smoothing.without_trend_in_seasons(fit), ["k"])
          .orderBy("h").collect()]
    assert fc == pytest.approx(whole[months:], rel=1e-3)


def test_single_series_forecast_recovers_a_short_exact_series(spark):
    whole = _line_and_season(36)
    rows = [(dt.date(2020 + i // 12, i % 12 + 1, 1), v) for i, v in enumerate(whole[:24])]
    out = forecasting.forecast_single_series(spark.createDataFrame(rows, "month date, target bigint"))
    assert [r.predicted_users for r in out.orderBy("year_month").collect()] == whole[24:]


def _plays(spark, counts):
    """One made-up row per play: ``counts`` plays of region A in consecutive months."""
    months = spark.createDataFrame([(dt.datetime(2021 + i // 12, i % 12 + 1, 2), n) for i, n in enumerate(counts)],
                                   "listen_time timestamp_ntz, n int")
    return {"listening_logs": months.select(F.lit(1).cast("bigint").alias("song_id"), "listen_time",
                                            F.lit("A").alias("region"), F.explode(F.sequence(F.lit(1), "n")))}


def test_backtest_learns_nothing_from_the_held_out_months(spark):
    known, tail = _line_and_season(26), [5, 600, 7, 80, 9, 1000]
    known[7] += 90

    def backtest(counts):
        return [tuple(r) for r in forecasting.forecast_backtest_by_region(_plays(spark, counts))
                .orderBy("year_month").collect()]

    one, other = backtest(known + tail), backtest(known + [100] * 6)
    assert [r[:4] for r in one] == [("A", f"2023-{i + 3:02d}", tail[i], known[14 + i]) for i in range(6)]
    assert [r[4:] for r in one] == [r[4:] for r in other]
    l0, trend = sum(known[:12]) / 12, (sum(known[12:24]) - sum(known[:12])) / 144
    level = l0 - 6.5 * trend
    seasons = [v - level - (i + 1) * trend for i, v in enumerate(known[:12])]
    alpha, beta, gamma = one[0][5:]
    for t, y in enumerate(known):
        e = y - level - trend - seasons[t % 12]
        level, trend = level + trend + alpha * e, trend + alpha * beta * e
        seasons[t % 12] += gamma * e
    assert [r[4] for r in one] == pytest.approx([level + h * trend + seasons[(25 + h) % 12] for h in range(1, 7)])
    assert backtest(known[:23] + tail) == []


def test_short_or_gappy_series_get_no_rows(spark):
    short = _series(spark, [1.0] * 23, key="short")
    gappy = _series(spark, [1.0] * 10 + [None] + [1.0] * 20, key="gappy")
    both = short.unionByName(gappy)
    assert smoothing.holt_winters_fixed(both).count() == 0
    assert smoothing.holt_winters_fit(both, ["k"]).count() == 0


def test_regularized_region_series_mark_gaps(spark):
    m = read_music(spark, data_dir("odd"))
    reg = forecasting.regularize_monthly_listens(m)
    spans = reg.groupBy("region").agg(F.min("month").alias("lo"), F.max("month").alias("hi"),
                                      F.count(F.lit(1)).alias("n")).collect()
    for r in spans:
        months = (r.hi.year - r.lo.year) * 12 + r.hi.month - r.lo.month + 1
        assert r.n == months
    assert reg.where(F.col("region").isNull()).count() == 0


def test_history_with_forecast_joins_at_last_month(spark):
    m = read_music(spark, data_dir("sf0.01"))
    hist = forecasting.history_with_forecast(m)
    per_region = hist.groupBy("region").agg(
        F.sum(F.col("is_boundary").cast("int")).alias("b"),
        F.sum((F.col("kind") == "forecast").cast("int")).alias("f")).collect()
    assert per_region and all(r.b == 2 and r.f == 13 for r in per_region)


def test_series_csv_rejects_bad_and_repeated_months(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text("﻿year,month,c1,cat1,target\n2024,2,,0,5\n2024,1,,1,4\n", encoding="utf-8")
    rows = forecasting.read_series_csv(spark, str(good)).collect()
    assert [(r.month, r.target) for r in rows] == [(dt.date(2024, 1, 1), 4), (dt.date(2024, 2, 1), 5)]
    bad = tmp_path / "bad.csv"
    bad.write_text("year,month,c1,cat1,target\n2024,13,,0,5\n", encoding="utf-8")
    with pytest.raises(Exception):
        forecasting.read_series_csv(spark, str(bad)).collect()
    dup = tmp_path / "dup.csv"
    dup.write_text("year,month,c1,cat1,target\n2024,1,,0,5\n2024,1,,0,6\n", encoding="utf-8")
    with pytest.raises(Exception):
        forecasting.read_series_csv(spark, str(dup)).collect()


def test_single_series_forecast_fails_on_gap(spark):
    rows = [(dt.date(2020 + i // 12, i % 12 + 1, 1), 10 + i) for i in range(30) if i != 7]
    df = spark.createDataFrame(rows, "month date, target bigint")
    with pytest.raises(Exception):
        forecasting.forecast_single_series(df).collect()
    full = spark.createDataFrame([(dt.date(2020 + i // 12, i % 12 + 1, 1), 10 + i) for i in range(30)],
                                 "month date, target bigint")
    out = forecasting.forecast_single_series(full).collect()
    assert [r.year_month for r in out] == [f"2022-{m:02d}" for m in range(7, 13)] + \
        [f"2023-{m:02d}" for m in range(1, 7)]
