"""Approximate listening statistics stay within their stated error bounds."""

from __future__ import annotations

import math

from conftest import data_dir
from tidemark.plans import estimates, music
from tidemark.sources.landing import read_music


def test_bounds_on_the_test_tables(spark):
    m = read_music(spark, data_dir("sf0.01"))
    counts = sorted(r.listens for r in music.song_listen_counts(m).collect())
    n, total = len(counts), sum(counts)
    desc = counts[::-1]
    t = estimates.approx_listen_quintile_threshold(m).collect()[0]
    p = math.ceil(n / 5)
    assert t.n_songs == n
    assert any(v == t.threshold and abs(i + 1 - p) <= 0.01 * n for i, v in enumerate(desc))
    for r in estimates.approx_song_listen_quantiles(m).collect():
        assert any(v == r.listens and abs(i + 1 - r.p * n) <= 0.01 * n for i, v in enumerate(counts))
    true = {r.song_id: r.listens for r in music.song_listen_counts(m).collect()}
    hits = {r.song_id: r.est_listens for r in estimates.approx_heavy_hitter_songs(m).collect()}
    assert {s for s, v in true.items() if v >= 0.01 * total} <= set(hits)
    assert all(true[s] >= 0.009 * total and abs(hits[s] - true[s]) <= 0.001 * total for s in hits)


def test_sampled_totals_scale_to_the_truth(spark):
    m = read_music(spark, data_dir("sf0.1"))
    truth = {(r.genre, r.region): r.total_listens for r in music.genre_region_listens(m).collect()}
    est = {(r.genre, r.region): r.est_listens
           for r in estimates.approx_genre_region_listens_sampled(m).collect()}
    big = [k for k, v in truth.items() if v >= 10_000]
    assert big
    assert all(k in est and abs(est[k] - truth[k]) <= 0.05 * truth[k] for k in big)
