"""Music reports against their reference SQL, on the full test tables and the odd ones."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_dir
from sqlcheck import assert_same, duck_over
from tidemark.plans import music, music_sql
from tidemark.sources.landing import read_music

REPORTS = {
    "monthly_listens": music_sql.MONTHLY_LISTENS_SQL,
    "monthly_listens_by_region": music_sql.MONTHLY_LISTENS_BY_REGION_SQL,
    "genre_monthly_listens": music_sql.GENRE_MONTHLY_LISTENS_SQL,
    "song_listen_counts": music_sql.SONG_LISTEN_COUNTS_SQL,
    "song_listen_quintiles": music_sql.SONG_LISTEN_QUINTILES_SQL,
    "top_rock_album": music_sql.TOP_ROCK_ALBUM_SQL,
    "top_album_per_genre": music_sql.TOP_ALBUM_PER_GENRE_SQL,
    "top_hit_artist": music_sql.TOP_HIT_ARTIST_SQL,
    "hit_songs_per_artist": music_sql.HIT_SONGS_PER_ARTIST_SQL,
    "region_top_songs": music_sql.REGION_TOP_SONGS_SQL,
    "unplayed_songs": music_sql.UNPLAYED_SONGS_SQL,
    "genre_share_by_region_month": music_sql.GENRE_SHARE_BY_REGION_MONTH_SQL,
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, folder, name):
    tables = data_dir(folder)
    m = read_music(spark, tables)
    assert_same(getattr(music, name)(m), duck_over(tables), REPORTS[name])


def _golden(spark):
    """A small made-up catalogue: a two-genre song, an unplayed song, two albums with one
    title, namesake artists, a repeated bridge row, NULL times and regions, and a tie at
    the edge of the top fifth."""
    t = dt.datetime(2024, 1, 5)
    m = {
        "genres": spark.createDataFrame([(1, "Rock"), (2, "rock"), (3, "Jazz")], "genre_id bigint, name string"),
        "artists": spark.createDataFrame([(10, "Ann"), (11, "Ann"), (12, "Bo")], "artist_id bigint, name string"),
        "albums": spark.createDataFrame([(100, "Same", 10), (101, "Same", 11), (102, "Other", 12)],
                                        "album_id bigint, title string, artist_id bigint"),
        "songs": spark.createDataFrame([(1, 100), (2, 100), (3, 101), (4, 102), (5, 102), (6, None)],
                                       "song_id bigint, album_id bigint"),
        "song_genres": spark.createDataFrame([(1, 1), (1, 3), (2, 2), (3, 1), (3, 1), (4, 3)],
                                             "song_id bigint, genre_id bigint"),
        "song_artists": spark.createDataFrame([(1, 10), (1, 12), (2, 10), (3, 11), (3, 11)],
                                              "song_id bigint, artist_id bigint"),
        "listening_logs": spark.createDataFrame(
            [(1, t, "North")] * 3 + [(2, t, "North")] * 2 + [(3, None, None)] * 2
            + [(4, t, "South")] * 2 + [(9, t, "South")],
            "song_id bigint, listen_time timestamp_ntz, region string"),
    }
    return m


def test_golden_catalogue(spark):
    m = _golden(spark)
    assert [tuple(r) for r in music.top_rock_album(m).collect()] == [("Same", "Ann", 4)]
    per_genre = {r.genre_id: (r.album, r.artist, r.listens) for r in music.top_album_per_genre(m).collect()}
    assert per_genre == {1: ("Same", "Ann", 4), 2: ("Same", "Ann", 2), 3: ("Same", "Ann", 3)}
    quint = {r.song_id: r.quintile for r in music.song_listen_quintiles(m).collect()}
    assert quint == {1: 1, 2: 2, 3: 3, 4: 4, 9: 5}
    assert {r.song_id for r in music.unplayed_songs(m).collect()} == {5, 6}
    assert [tuple(r) for r in music.top_collab_album(m).collect()] == [("Same", "Ann", 1)]
    assert {tuple(r) for r in music.collab_songs(m).collect()} == {(1, 2), (3, 2)}
    months = [tuple(r) for r in music.monthly_listens(m).collect()]
    assert months == [(None, 2), ("2024-01", 8)]
