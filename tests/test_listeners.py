"""Listener jobs against plain Python versions, on small made-up logs and on the test tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from conftest import data_dir
from tidemark import jobs
from tidemark.plans import listeners
from tidemark.sources.landing import read_table

PLAYS = "song_id bigint, user_id bigint, listen_time timestamp_ntz, region string"
UNIFIED = "song_id bigint, listener_id bigint, listen_time timestamp_ntz, region string"
START = dt.datetime(2024, 1, 31, 23, 0)


def _final_ids(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    return find


def _unified(plays, links):
    find = _final_ids(links)
    return {(s, None if u is None else find(u), t, r) for s, u, t, r in plays}


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_unified_plays_equal_union_find(spark):
    rng = random.Random(5)
    links = [(5, 3), (3, 9), (7, 9), (9, 5), (4, 4), (6, None), (5, 3)]
    links += [(n + rng.choice([1, 2, 7]), n) for n in range(100, 160)]
    plays = [(rng.randrange(4), rng.choice([None, 3, 4, 5, 6, 7, 9, *range(100, 160)]),
              rng.choice([None, START]), rng.choice([None, "A"])) for _ in range(400)]
    got = listeners.unify_plays(spark.createDataFrame(plays, PLAYS),
                                spark.createDataFrame(links, "id1 bigint, id2 bigint"))
    assert _rows(got) == Counter(_unified(plays, links))
    assert {r.listener_id for r in got.collect()} >= {3, 4, 6, None}


def _sessions(rows):
    by_listener = defaultdict(list)
    for song, who, when, _ in rows:
        if who is not None and when is not None:
            by_listener[who].append((when, song))
    out = Counter()
    for who, plays in by_listener.items():
        current = []
        for play in sorted(plays) + [(dt.datetime.max, None)]:
            if current and play[0] - current[-1][0] > dt.timedelta(minutes=30):
                out[who, current[0][0], current[-1][0], len(current), len({s for _, s in current})] += 1
                current = []
            current.append(play)
    return out


def _audience(rows):
    rows = [r for r in rows if r[1] is not None and r[2] is not None]
    months = defaultdict(set)
    for _, who, when, _ in rows:
        months[who].add(when.year * 12 + when.month)
    groups = defaultdict(list)
    for _, who, when, region in rows:
        groups[region, when.strftime("%Y-%m"), when.year * 12 + when.month].append(who)
    return Counter((region, label, len(set(who)), sum(min(months[w]) == m for w in set(who)),
                    sum(m - 1 in months[w] for w in set(who)), len(who))
                   for (region, label, m), who in groups.items())


def test_sessions_and_audience_equal_plain_loops(spark):
    rng = random.Random(2)
    rows = {(1, 1, START, "A"), (2, 1, START + dt.timedelta(minutes=30), "A"),
            (1, 1, START + dt.timedelta(minutes=60, seconds=1), None), (1, None, START, "A"), (1, 1, None, "A"),
            (3, 1, START + dt.timedelta(minutes=60, seconds=1), "B")}
    for who in (2, 3):
        when = dt.datetime(2023, 11, 1) if who == 2 else dt.datetime(1969, 12, 30)
        for _ in range(400):
            when += dt.timedelta(minutes=rng.choice([0, 1, 29, 30, 30, 31, 600, 20000]),
                                 microseconds=rng.choice([0, 0, 1]))
            rows.add((rng.randrange(5), who, when, rng.choice(["A", "a", None])))
    df = spark.createDataFrame(list(rows), UNIFIED)
    assert _rows(listeners.listening_sessions(df)) == _sessions(rows)
    assert _rows(listeners.active_listeners_by_region(df)) == _audience(rows)


def test_listener_jobs_on_tables_with_odd_rows(spark):
    tables = data_dir("odd")
    rows = _unified([tuple(r) for r in read_table(spark, tables, "user_plays")
                     .select("song_id", "user_id", "listen_time", "region").collect()],
                    [tuple(r) for r in read_table(spark, tables, "user_links").select("id1", "id2").collect()])
    assert _rows(jobs.unify_listener_log(spark, tables)) == Counter(rows)
    assert _rows(jobs.listening_sessions(spark, tables)) == _sessions(rows)
    assert _rows(jobs.active_listeners_by_region(spark, tables)) == _audience(rows)


def _best_open(order, played, k=10):
    return [s for s in order if s not in played][:k]


def test_first_unplayed_songs_equal_a_plain_search(spark):
    rng = random.Random(3)
    order = {g: rng.sample(range(30), 30) for g in (0, 1)}
    played = {w: set(rng.sample(range(30), n)) | {99} for w, n in enumerate([0, 1, 10, 25, 30, 29])}
    got = listeners.first_unplayed(
        spark.createDataFrame([(w, s) for w, songs in played.items() for s in songs],
                              "listener_id bigint, song_id bigint"),
        spark.createDataFrame([(w, w % 2) for w in played], "listener_id bigint, taste int"),
        spark.createDataFrame([(g, s, p) for g in order for p, s in enumerate(order[g])],
                              "taste int, song_id bigint, place bigint"))
    want = {(w, i + 1, s) for w in played for i, s in enumerate(_best_open(order[w % 2], played[w]))}
    assert _rows(got) == Counter(want)


def test_songs_by_taste_list_no_more_unplayed_songs_than_needed(spark):
    rng = random.Random(4)
    taste = {w: w % 3 for w in range(12)}  # nobody is in group 3
    plays = {(w, rng.choice([*range(25), 99])): rng.randint(1, 3) for w in taste for _ in range(6)}
    total, fans = Counter(), Counter()
    for (w, song), n in plays.items():
        total[song] += n
        fans[taste[w], song] += 1
    got = listeners.songs_by_taste(
        spark.createDataFrame([(w, s, n) for (w, s), n in plays.items()], "listener_id bigint, song_id bigint, plays bigint"),
        spark.createDataFrame(list(taste.items()), "listener_id bigint, taste int"),
        spark.createDataFrame([(s,) for s in [*range(60), 7]], "song_id bigint"), groups=4, k=5)
    want = Counter()
    for g in range(4):
        order = sorted(range(60), key=lambda s: (-fans[g, s], -total[s], s))
        known = sum(fans[g, s] > 0 for s in order)
        want.update((g, s, place) for place, s in enumerate(order[:known + 5]))
    assert _rows(got) == want


def test_recommendations_beat_the_hit_list_and_ignore_the_held_back_months(spark):
    tables = data_dir("sf0.01")
    plays, songs = jobs.unify_listener_log(spark, tables).cache(), read_table(spark, tables, "songs")
    rows = [tuple(r) for r in plays.collect() if r.listener_id is not None and r.listen_time is not None]
    cut = dt.datetime(2025, 4, 1)
    played, later, hits = defaultdict(set), defaultdict(set), Counter()
    for song, who, when, _ in rows:
        (played if when < cut else later)[who].add(song)
        hits[song] += when < cut
    catalogue = sorted((r.song_id for r in songs.collect()), key=lambda s: (-hits[s], s))

    got = defaultdict(dict)
    for r in listeners.recommend_songs(plays, songs).collect():
        got[r.listener_id][r.position] = r.song_id
    assert got.keys() == played.keys()
    for who, best in got.items():
        assert sorted(best) == list(range(1, 11)) and len(set(best.values())) == 10
        assert not set(best.values()) & played[who] and set(best.values()) <= set(catalogue)
    ours = sum(len(set(best.values()) & later[who]) for who, best in got.items())
    plain = sum(len(set(_best_open(catalogue, played[who])) & later[who]) for who in played)
    assert ours > plain

    latest = max(r[2] for r in rows)
    other_end = plays.where(f"listen_time < '{cut}'").union(
        spark.createDataFrame([(catalogue[-1], w, latest, None) for w in list(played)[:50]], UNIFIED))
    again = defaultdict(dict)
    for r in listeners.recommend_songs(other_end, songs).collect():
        again[r.listener_id][r.position] = r.song_id
    assert again == got
