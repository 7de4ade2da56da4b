"""Music-streaming reports over the catalogue and the listening log.

``m`` is the dict returned by :func:`tidemark.sources.landing.read_music`. The listening log
is by far the largest table and one song holds about a tenth of all plays, so every report
first counts plays per song (and region or month where needed). That aggregate is combined
on the map side, which shrinks the hot song to one row per task before any shuffle, and
only the much smaller per-song counts are joined to the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parse import year_month
from tidemark.operators.ranking import global_ntile, top_one_per_group


def song_listen_counts(m: dict[str, DataFrame]) -> DataFrame:
    """Plays per song id in the log, whether or not the song is in the catalogue."""
    return m["listening_logs"].groupBy("song_id").agg(F.count(F.lit(1)).alias("listens"))


def monthly_listens(m: dict[str, DataFrame]) -> DataFrame:
    """Plays per calendar month; undated plays form the NULL month, listed first."""
    out = (m["listening_logs"].groupBy(year_month("listen_time").alias("year_month"))
           .agg(F.count(F.lit(1)).alias("total_listens")))
    return out.orderBy(F.col("year_month").asc_nulls_first())


def monthly_listens_by_region(m: dict[str, DataFrame]) -> DataFrame:
    """Plays per region text (exactly as stored) and calendar month."""
    return (m["listening_logs"]
            .groupBy("region", year_month("listen_time").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("total_listens")))


def genre_plays(m: dict[str, DataFrame], extra: list[str]) -> DataFrame:
    """Plays per (genre_id, genre, *extra): each play counts once per bridge row."""
    per_song = (m["listening_logs"].groupBy("song_id", *extra)
                .agg(F.count(F.lit(1)).alias("plays")))
    catalogued = per_song.join(m["songs"].select("song_id"), "song_id", "left_semi")
    tagged = catalogued.join(m["song_genres"].select("song_id", "genre_id"), "song_id")
    return tagged.join(m["genres"].select("genre_id", F.col("name").alias("genre")), "genre_id")


def genre_region_listens(m: dict[str, DataFrame]) -> DataFrame:
    """Plays per genre and region in long form, most played first."""
    named = genre_plays(m, ["region"])
    out = (named.groupBy("genre_id", "genre", "region")
           .agg(F.sum("plays").alias("total_listens")))
    return out.select("genre", "region", "total_listens").orderBy(F.desc("total_listens"))


def genre_monthly_listens(m: dict[str, DataFrame]) -> DataFrame:
    """Plays per genre and calendar month (NULL month for undated plays)."""
    logs = m["listening_logs"].withColumn("year_month", year_month("listen_time"))
    named = genre_plays({**m, "listening_logs": logs}, ["year_month"])
    return (named.groupBy("genre_id", "genre", "year_month")
            .agg(F.sum("plays").alias("total_listens")))


def _album_genre_plays(m: dict[str, DataFrame], genres: DataFrame) -> DataFrame:
    """Plays per (genre_id, album_id) for songs tagged with one of ``genres``."""
    per_song = song_listen_counts(m)
    songs = m["songs"].select("song_id", "album_id")
    albums = m["albums"].select("album_id", "title", "artist_id")
    artists = m["artists"].select("artist_id", F.col("name").alias("artist"))
    tagged = (per_song.join(songs, "song_id")
              .join(m["song_genres"].select("song_id", "genre_id"), "song_id")
              .join(genres, "genre_id"))
    with_album = tagged.join(albums, "album_id").join(artists, "artist_id")
    return (with_album.groupBy("genre_id", "album_id", "title", "artist")
            .agg(F.sum("listens").alias("listens")))


def top_rock_album(m: dict[str, DataFrame], genre: str = "Rock") -> DataFrame:
    """The album whose songs tagged with the genre named exactly ``genre`` were played most."""
    genres = m["genres"].where(F.col("name") == F.lit(genre)).select("genre_id")
    per_album = _album_genre_plays(m, genres)
    totals = per_album.groupBy("album_id", "title", "artist").agg(F.sum("listens").alias("listens"))
    return (totals.orderBy(F.desc("listens"), F.asc("album_id")).limit(1)
            .select(F.col("title").alias("album"), "artist", "listens"))


def top_album_per_genre(m: dict[str, DataFrame]) -> DataFrame:
    """For every genre id, its most played album (ties by album id ascending)."""
    genres = m["genres"].select("genre_id")
    per_album = _album_genre_plays(m, genres)
    best = top_one_per_group(
        per_album, ["genre_id"], [F.col("listens"), -F.col("album_id")],
        ["title", "artist", "listens"])
    names = m["genres"].select("genre_id", F.col("name").alias("genre"))
    return best.join(names, "genre_id").select(
        "genre_id", "genre", F.col("title").alias("album"), "artist", "listens")


def _hits(m: dict[str, DataFrame], buckets: int = 5) -> DataFrame:
    """Played songs with a known album and album artist, in the first of ``buckets``."""
    songs = m["songs"].select("song_id", "album_id")
    albums = m["albums"].select("album_id", "artist_id")
    artists = m["artists"].select("artist_id")
    played = (song_listen_counts(m).join(songs, "song_id").join(albums, "album_id")
              .join(artists, "artist_id"))
    bucketed = global_ntile(played, [F.desc("listens"), F.asc("song_id")], buckets, "bucket")
    return bucketed.where(F.col("bucket") == 1)


def hit_songs_per_artist(m: dict[str, DataFrame], buckets: int = 5) -> DataFrame:
    """Per artist, how many of their albums' songs are in the top fifth by plays."""
    names = m["artists"].select("artist_id", F.col("name").alias("artist"))
    per_artist = _hits(m, buckets).groupBy("artist_id").agg(F.count(F.lit(1)).alias("top_songs"))
    return per_artist.join(names, "artist_id").select("artist_id", "artist", "top_songs")


def top_hit_artist(m: dict[str, DataFrame], buckets: int = 5) -> DataFrame:
    """The artist credited with most top-fifth songs (ties by artist id)."""
    return (hit_songs_per_artist(m, buckets)
            .orderBy(F.desc("top_songs"), F.asc("artist_id")).limit(1)
            .select("artist", "top_songs"))


def song_listen_quintiles(m: dict[str, DataFrame], buckets: int = 5) -> DataFrame:
    """Every played song id with its bucket among five equal-count buckets, most played first."""
    counts = song_listen_counts(m)
    return global_ntile(counts, [F.desc("listens"), F.asc("song_id")], buckets, "quintile") \
        .select("song_id", "listens", "quintile")


def collab_songs(m: dict[str, DataFrame]) -> DataFrame:
    """Song ids with more than one song_artists row (repeated rows count)."""
    return (m["song_artists"].groupBy("song_id").agg(F.count(F.lit(1)).alias("artist_rows"))
            .where(F.col("artist_rows") > 1))


def album_collab_counts(m: dict[str, DataFrame]) -> DataFrame:
    """Per album, its number of collaboration songs, with title and the album artist's name."""
    songs = m["songs"].select("song_id", "album_id")
    albums = m["albums"].select("album_id", "title", "artist_id")
    artists = m["artists"].select("artist_id", F.col("name").alias("artist"))
    joined = (collab_songs(m).join(songs, "song_id").join(albums, "album_id")
              .join(artists, "artist_id"))
    return (joined.groupBy("album_id", "title", "artist")
            .agg(F.count(F.lit(1)).alias("collab_count"))
            .select("album_id", F.col("title").alias("album"), "artist", "collab_count"))


def top_collab_album(m: dict[str, DataFrame]) -> DataFrame:
    """The album with most collaboration songs (ties by album id)."""
    return (album_collab_counts(m).orderBy(F.desc("collab_count"), F.asc("album_id")).limit(1)
            .select("album", "artist", "collab_count"))


def region_top_songs(m: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """The ``k`` most played song ids per region text (ties by song id).

    The row-number filter lets Spark cut each region to ``k`` rows inside every map task
    before the shuffle, so a large region never reaches one task whole.
    """
    counts = (m["listening_logs"].groupBy("region", "song_id")
              .agg(F.count(F.lit(1)).alias("listens")))
    w = Window.partitionBy("region").orderBy(F.desc("listens"), F.asc("song_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("region", F.col("rank").cast("int"), "song_id", "listens")


def unplayed_songs(m: dict[str, DataFrame]) -> DataFrame:
    """Catalogue songs that have no row in the listening log."""
    played = m["listening_logs"].select("song_id").distinct()
    return m["songs"].select("song_id", "album_id").join(played, "song_id", "left_anti")


def genre_share_by_region_month(m: dict[str, DataFrame]) -> DataFrame:
    """Each genre's share of a region's genre-counted plays per month.

    Plays are counted per genre as in :func:`genre_region_listens`; undated plays and plays
    without a region are left out. The share divides by the region-month total over all
    genres, so shares of one region and month sum to one. The window runs over the small
    aggregated table (regions x months x genres), never over raw plays.
    """
    logs = m["listening_logs"].where(F.col("region").isNotNull() & F.col("listen_time").isNotNull()) \
        .withColumn("year_month", year_month("listen_time"))
    named = genre_plays({**m, "listening_logs": logs}, ["region", "year_month"])
    per_genre = named.groupBy("region", "year_month", "genre_id", "genre") \
        .agg(F.sum("plays").alias("listens"))
    total = Window.partitionBy("region", "year_month")
    return per_genre.withColumn("share", F.col("listens") / F.sum("listens").over(total))


def weekly_song_charts(m: dict[str, DataFrame], size: int = 100) -> DataFrame:
    """Weekly charts per region with each song's earlier course.

    Weeks start on Monday. Equal plays rank by lesser song id. ``previous_position`` is the
    place in the chart of the week just before; ``best_position`` and ``weeks_on_chart`` cover
    the charts up to the row's own week, so later plays never change a published chart. Songs
    are counted before they are ranked, and only chart rows are followed through the weeks.
    """
    week = F.date_trunc("week", "listen_time").cast("date")
    counts = m["listening_logs"].where("listen_time IS NOT NULL") \
        .groupBy("region", week.alias("week_start"), "song_id").agg(F.count(F.lit(1)).alias("plays"))
    ranked = Window.partitionBy("region", "week_start").orderBy(F.desc("plays"), "song_id")
    chart = counts.withColumn("position", F.row_number().over(ranked)).where(F.col("position") <= size)
    course = Window.partitionBy("region", "song_id").orderBy("week_start")
    week_before = F.lag("week_start").over(course) == F.date_sub("week_start", 7)
    return chart.select(
        "region", "week_start", "position", "song_id", "plays",
        F.when(week_before, F.lag("position").over(course)).alias("previous_position"),
        F.min("position").over(course).alias("best_position"),
        F.row_number().over(course).alias("weeks_on_chart"))
