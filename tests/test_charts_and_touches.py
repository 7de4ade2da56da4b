"""Weekly charts, artist payouts and last touches against plain loops, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from tidemark.plans import listeners, music, retail

START = dt.datetime(2023, 12, 28, 22, 0)


def test_weekly_charts_follow_songs(spark):
    pick = random.Random(1)
    logs = [(pick.randint(1, 9), pick.choice([None, START + dt.timedelta(hours=pick.randint(0, 24 * 60))]),
             pick.choice(["north", None])) for _ in range(900)]
    table = spark.createDataFrame(logs, "song_id bigint, listen_time timestamp_ntz, region string")
    counts = defaultdict(Counter)
    for song, time, region in logs:
        if time:
            counts[region, time.date() - dt.timedelta(days=time.weekday())][song] += 1
    places = {key: {s: i for i, (s, _) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:4], 1)}
              for key, c in counts.items()}
    want = set()
    for (region, week), chart in places.items():
        for song, place in chart.items():
            past = [c[song] for (r, w), c in places.items() if r == region and w <= week and song in c]
            before = places.get((region, week - dt.timedelta(days=7)), {}).get(song)
            want.add((region, week, place, song, counts[region, week][song], before, min(past), len(past)))
    got = music.weekly_song_charts({"listening_logs": table}, size=4).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_payout_shares(spark):
    pick = random.Random(2)
    plays = [(pick.randint(1, 8), pick.choice([None, 1, 2, 3, 3, 3]),
              pick.choice([None, START, START + dt.timedelta(days=9)]), "r") for _ in range(300)]
    artist = {1: 10, 2: 10, 3: 11, 4: 12}  # songs 5 to 8: no such artist, album or song
    got = {(r.year_month, r.artist_id): r for r in listeners.artist_payout_shares(
        spark.createDataFrame(plays, "song_id bigint, listener_id bigint, listen_time timestamp_ntz, region string"),
        spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 3), (5, 4), (6, 99), (7, None)], "song_id bigint, album_id bigint"),
        spark.createDataFrame([(1, "a", 10), (2, "a", 11), (3, "b", 12), (4, "c", 77)], "album_id bigint, title string, artist_id bigint"),
        spark.createDataFrame([(10, "x"), (11, "x"), (12, "y")], "artist_id bigint, name string")).collect()}
    own = defaultdict(Counter)
    for song, listener, time, _ in plays:
        if listener and time:
            own[f"{time:%Y-%m}", listener][artist.get(song)] += 1
    for month in {m for m, _ in own}:
        heard = [c for (m, _), c in own.items() if m == month]
        total = sum(heard, Counter())
        assert {a for m, a in got if m == month} == set(total)
        for who, n in total.items():
            row = got[month, who]
            assert row.plays == n and math.isclose(row.pool_share, n / total.total())
            assert math.isclose(row.listener_share, sum(c[who] / c.total() for c in heard) / len(heard))


def test_last_touch_before_each_order(spark):
    pick = random.Random(3)

    def moment():
        return pick.choice([None, *(START + dt.timedelta(hours=pick.randint(0, 90)) for _ in range(9))])

    orders = [(i, pick.randint(1, 3), pick.randint(1, 3), moment()) for i in range(200)]
    events = [(str(pick.randint(1, 30)), pick.choice(["1", "2.0", "x", None]), pick.choice(["1", "2", "3.0", None]),
               moment(), pick.choice(["view", "cart", None])) for _ in range(150)]
    events += events[:20]
    got = {r.order_id: tuple(r)[1:] for r in retail.order_last_touch({
        "fact_orders": spark.createDataFrame(orders, "order_id bigint, customer_id bigint, product_id bigint, order_timestamp timestamp_ntz"),
        "fact_events": spark.createDataFrame(events, "event_id string, customer_id string, product_id string, event_timestamp timestamp_ntz, event_type string"),
    }).collect()}
    ids = {"1": 1, "2": 2, "2.0": 2, "3.0": 3}
    assert len(got) == len(orders)
    for order, customer, product, at in orders:
        past = [e for e in events if at and e[3] and e[3] <= at and ids.get(e[1]) == customer]
        last = max(past, key=lambda e: (e[3], e[0], e[4] or ""), default=(None,) * 5)
        seen = max((e[3] for e in past if ids.get(e[2]) == product), default=None)
        assert got[order] == (last[3], last[4], seen)


def test_busy_customers_get_the_same_last_touches(spark):
    pick = random.Random(4)
    hour = [START + dt.timedelta(hours=h) for h in range(90)]
    orders = [(i, pick.choice([1, 1, 1, 2, 3]), pick.randint(1, 3), pick.choice(hour)) for i in range(200)]
    events = [(str(i), pick.choice("11123"), pick.choice("123"), pick.choice(hour), "view") for i in range(200)]
    tables = {
        "fact_orders": spark.createDataFrame(orders, "order_id bigint, customer_id bigint, product_id bigint, order_timestamp timestamp_ntz"),
        "fact_events": spark.createDataFrame(events, "event_id string, customer_id string, product_id string, event_timestamp timestamp_ntz, event_type string")}
    together, one_spread, all_spread = (
        Counter(tuple(r) for r in retail.order_last_touch(tables, busy_rows=n).collect()) for n in (1000, 150, 0))
    assert together == one_spread == all_spread and together.total() == len(orders)
