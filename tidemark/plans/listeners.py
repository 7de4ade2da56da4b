"""Listener analyses: one id per person, sessions, monthly audience and song recommendations.

Account ids change. :func:`unify_plays` gives every play the final id of its listener, and all
other jobs here read its rows. One account may hold a large part of the log, so plays are
counted per listener and time slot, month or song before anything is gathered per listener;
what a listener's own window then sees is bounded by the time span or the catalogue, never by
the number of plays.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parse import year_month
from tidemark.operators.graph import connected_components
from tidemark.operators.ranking import global_positions
from tidemark.session import checkpoint_root

SESSION_GAP_MINUTES = 30
HELD_BACK_MONTHS = 3
RECOMMENDED = 10

# Size of the learned listener profiles and number of groups of like-minded listeners.
PROFILE_SIZE = 16
TASTES = 32


def unify_plays(plays: DataFrame, links: DataFrame) -> DataFrame:
    """Plays under their listener's final id, each play once.

    Accounts joined by ``links`` (``id1``, ``id2``; any direction, any number of steps) belong
    to one listener, known by the least of the ids. An account without links keeps its id, and
    a play without an account keeps NULL. Rows equal in all columns are one play.
    """
    edges = links.select(F.col("id1").cast("bigint").alias("a"), F.col("id2").cast("bigint").alias("b")) \
        .dropna()
    final = connected_components(edges).select(F.col("v").alias("user_id"), "m")
    return plays.join(final, "user_id", "left").select(
        "song_id", F.coalesce("m", "user_id").alias("listener_id"), "listen_time", "region").distinct()


def _known(plays: DataFrame) -> DataFrame:
    return plays.where(F.col("listener_id").isNotNull() & F.col("listen_time").isNotNull())


def listening_sessions(plays: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Runs of a listener's plays in which none starts more than the gap after the one before.

    ``plays`` are unified plays. They are first counted per listener, song and time slot as
    long as the gap. Plays of one slot always belong together, so only the slots have to be put
    in order to find where a session ends: however much a listener plays, their number is
    bounded by the time span.
    """
    checkpoint_root(plays.sparkSession)
    gap = gap_minutes * 60 * 1_000_000
    moment = F.unix_micros(F.col("listen_time").cast("timestamp"))
    per_song = (_known(plays).groupBy("listener_id", F.floor(moment / F.lit(gap)).alias("slot"), "song_id")
                .agg(F.min("listen_time").alias("first"), F.max("listen_time").alias("last"),
                     F.count(F.lit(1)).alias("plays"))).checkpoint()
    slots = per_song.groupBy("listener_id", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("plays").alias("plays"))
    in_order = Window.partitionBy("listener_id").orderBy("slot")
    pause = F.unix_micros(F.col("first").cast("timestamp")) - \
        F.unix_micros(F.lag("last").over(in_order).cast("timestamp"))
    opening = F.when(pause.isNull() | (pause > gap), F.col("first"))
    slots = slots.withColumn("opening", opening).withColumn(
        "session_start", F.last("opening", ignorenulls=True).over(in_order))
    sessions = slots.groupBy("listener_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("plays").alias("plays"))
    songs = (per_song.join(slots.select("listener_id", "slot", "session_start"), ["listener_id", "slot"])
             .select("listener_id", "session_start", "song_id").distinct()
             .groupBy("listener_id", "session_start").agg(F.count(F.lit(1)).alias("songs")))
    return sessions.join(songs, ["listener_id", "session_start"]).select(
        "listener_id", "session_start", "session_end", "plays", "songs")


def active_listeners_by_region(plays: DataFrame) -> DataFrame:
    """Exact monthly audience per region: listeners, new ones, returning ones and plays.

    A listener is new in the month of their first play anywhere, and returns if they also
    played, anywhere, in the month before. The region is grouped as stored, NULL included.
    """
    month = F.year("listen_time") * 12 + F.month("listen_time")
    active = (_known(plays).groupBy("listener_id", "region", month.alias("month"),
                                    year_month("listen_time").alias("year_month"))
              .agg(F.count(F.lit(1)).alias("plays")))
    own = Window.partitionBy("listener_id")
    month_before = own.orderBy("month").rangeBetween(-1, -1)
    active = active.withColumns({
        "new": F.col("month") == F.min("month").over(own),
        "returned": F.count(F.lit(1)).over(month_before) > 0,
    })
    return active.groupBy("region", "year_month").agg(
        F.count(F.lit(1)).alias("listeners"), F.count_if("new").alias("new_listeners"),
        F.count_if("returned").alias("returned_listeners"), F.sum("plays").alias("plays"))


def artist_payout_shares(plays: DataFrame, songs: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Each artist's share of a month's subscription money, settled in two ways.

    ``pool_share`` divides by all plays of the month. ``listener_share`` splits every listener's
    money by what that listener played and averages over the month's listeners. Plays of songs
    without a known artist belong to the NULL artist, so both shares add up to 1. Plays are
    counted per listener and song first; a listener then has at most one row per artist.
    """
    owner = songs.select("song_id", "album_id").join(albums.select("album_id", "artist_id"), "album_id") \
        .join(artists.select("artist_id"), "artist_id").select("song_id", "artist_id")
    per_song = _known(plays).groupBy(year_month("listen_time").alias("year_month"), "listener_id", "song_id") \
        .agg(F.count(F.lit(1)).alias("plays"))
    per_artist = per_song.join(owner, "song_id", "left") \
        .groupBy("year_month", "listener_id", "artist_id").agg(F.sum("plays").alias("plays"))
    own = Window.partitionBy("year_month", "listener_id")
    parts = per_artist.withColumns({
        "part": F.col("plays") / F.sum("plays").over(own),
        "first": F.row_number().over(own.orderBy("artist_id")) == 1,
    })
    shares = parts.groupBy("year_month", "artist_id").agg(
        F.sum("plays").alias("plays"), F.sum("part").alias("parts"), F.count_if("first").alias("listeners"))
    month = Window.partitionBy("year_month")
    return shares.select(
        "year_month", "artist_id", "plays",
        (F.col("plays") / F.sum("plays").over(month)).alias("pool_share"),
        (F.col("parts") / F.sum("listeners").over(month)).alias("listener_share"))


# Recommendations -----------------------------------------------------------------------------

def earlier_plays(plays: DataFrame, held_back_months: int = HELD_BACK_MONTHS) -> DataFrame:
    """Plays of known listeners before the last calendar months, which are held back."""
    known = _known(plays)
    end = known.agg(F.add_months(F.trunc(F.max("listen_time"), "month"), 1 - held_back_months).alias("end"))
    return known.join(F.broadcast(end), F.col("listen_time") < F.col("end")).drop("end")


def listener_tastes(counts: DataFrame, tastes: int = TASTES, seed: int = 1) -> DataFrame:
    """``(listener_id, taste)``: groups of listeners who play the same songs.

    ``counts`` has ``listener_id``, ``song_id`` and ``plays``. Matrix factorisation describes
    each listener by a short profile learned from everyone's plays; the directions of the
    profiles are then clustered.
    """
    def numbered(column: str, out: str) -> DataFrame:
        return global_positions(counts.select(column).distinct(), [F.col(column)], out) \
            .withColumn(out, F.col(out).cast("int"))

    people, songs = numbered("listener_id", "u"), numbered("song_id", "i")
    ratings = counts.join(people, "listener_id").join(songs, "song_id") \
        .select("u", "i", F.col("plays").cast("float").alias("plays"))
    model = ALS(rank=PROFILE_SIZE, maxIter=8, implicitPrefs=True, alpha=10.0, regParam=0.1, seed=seed,
                userCol="u", itemCol="i", ratingCol="plays").fit(ratings)
    profiles = model.userFactors.select(F.col("id").alias("u"), "features") \
        .where(F.exists("features", lambda x: x != 0)) \
        .select("u", array_to_vector("features").alias("features")).checkpoint()
    if profiles.limit(1).count() == 0:
        return people.select("listener_id", F.lit(0).alias("taste"))
    groups = KMeans(k=tastes, distanceMeasure="cosine", seed=seed, maxIter=30).fit(profiles).transform(profiles)
    return people.join(groups.select("u", "prediction"), "u", "left").select(
        "listener_id", F.coalesce("prediction", F.lit(0)).alias("taste"))


def songs_by_taste(counts: DataFrame, tastes: DataFrame, songs: DataFrame, groups: int = TASTES,
                   k: int = RECOMMENDED) -> DataFrame:
    """``(taste, song_id, place)``: the catalogue in each group's own order, from place 0.

    Songs that more of the group's listeners play come first, then those with more plays by
    everyone, then the lesser id. Of the songs that nobody in a group plays only the first ``k`` are
    listed, as no listener needs more; so the rows grow with what is played and not with the
    catalogue times the groups.
    """
    fans = counts.join(tastes, "listener_id").groupBy("taste", "song_id").agg(F.count(F.lit(1)).alias("fans")) \
        .checkpoint()
    total = counts.groupBy("song_id").agg(F.sum("plays").alias("total"))
    catalogue = songs.select("song_id").distinct().join(total, "song_id", "left").na.fill(0, ["total"])
    # Songs played by the same groups are open to the same others, which need the first k of them.
    played_by = fans.groupBy("song_id").agg(F.sort_array(F.collect_set("taste")).alias("played_by"))
    alike = Window.partitionBy("played_by").orderBy(F.desc("total"), "song_id")
    in_group = Window.partitionBy("taste").orderBy(F.desc("total"), "song_id")
    every = F.sequence(F.lit(0), F.lit(groups - 1))
    others = (catalogue.join(played_by, "song_id", "left")
              .withColumn("n", F.row_number().over(alike)).where(F.col("n") <= k)
              .withColumn("taste", F.explode(F.array_except(every, F.coalesce("played_by", F.array().cast("array<int>")))))
              .withColumn("n", F.row_number().over(in_group)).where(F.col("n") <= k)
              .select("taste", "song_id", F.lit(0).cast("bigint").alias("fans"), "total"))
    scored = fans.join(catalogue, "song_id").select("taste", "song_id", "fans", "total").unionByName(others)
    placed = global_positions(scored, [F.col("taste"), F.desc("fans"), F.desc("total"), F.col("song_id")], "place")
    first = placed.groupBy("taste").agg(F.min("place").alias("first"))
    return placed.join(first, "taste").select("taste", "song_id", (F.col("place") - F.col("first")).alias("place"))


def first_unplayed(played: DataFrame, tastes: DataFrame, ranked: DataFrame, k: int = RECOMMENDED) -> DataFrame:
    """The first ``k`` songs of each listener's group order that the listener has not played.

    If the i-th played song (from 0) stands at place p, then p - i unplayed songs come before
    it. So the unplayed song with j others before it stands at place j plus the number of
    played songs with p - i <= j. That finds the songs from counts, without pairing listeners
    with the catalogue, and gives fewer than ``k`` only where the catalogue has no more.
    """
    own = Window.partitionBy("listener_id").orderBy("place")
    places = (played.select("listener_id", "song_id").distinct().join(tastes, "listener_id")
              .join(ranked, ["taste", "song_id"])
              .select("listener_id", (F.col("place") - F.row_number().over(own) + 1).alias("open_before")))
    skipped = places.where(F.col("open_before") < k).groupBy("listener_id", "open_before") \
        .agg(F.count(F.lit(1)).alias("n")).groupBy("listener_id") \
        .agg(F.map_from_entries(F.collect_list(F.struct("open_before", "n"))).alias("skipped"))
    wanted = (tastes.join(skipped, "listener_id", "left")
              .withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
              .withColumn("place", F.expr("""j + coalesce(aggregate(map_entries(skipped), 0L,
                  (sum, e) -> sum + if(e.key <= j, e.value, 0L)), 0L)""")))
    return wanted.join(ranked, ["taste", "place"]).select(
        "listener_id", (F.col("j") + 1).cast("int").alias("position"), "song_id")


def recommend_songs(plays: DataFrame, songs: DataFrame, k: int = RECOMMENDED,
                    held_back_months: int = HELD_BACK_MONTHS) -> DataFrame:
    """``k`` catalogue songs per listener that they have not played, best first.

    Learned from unified ``plays`` before the held-back months only, which stay free for
    measuring how good the choice is.
    """
    checkpoint_root(plays.sparkSession)
    counts = earlier_plays(plays, held_back_months).groupBy("listener_id", "song_id") \
        .agg(F.count(F.lit(1)).alias("plays")).checkpoint()
    if counts.limit(1).count() == 0:
        return counts.select("listener_id", F.lit(1).alias("position"), "song_id")
    tastes = listener_tastes(counts).checkpoint()
    return first_unplayed(counts, tastes, songs_by_taste(counts, tastes, songs, k=k).checkpoint(), k)
