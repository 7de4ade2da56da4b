"""Reference SQL for the music reports, written for DuckDB over the same tables.

The tests run these next to the Spark jobs and compare the results; each statement states
what its report returns in plain SQL, with the same tie-breaks and NULL ordering.
"""

MONTHLY_LISTENS_SQL = """
SELECT strftime(listen_time, '%Y-%m') AS year_month, count(*) AS total_listens
FROM listening_logs GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

MONTHLY_LISTENS_BY_REGION_SQL = """
SELECT region, strftime(listen_time, '%Y-%m') AS year_month, count(*) AS total_listens
FROM listening_logs GROUP BY 1, 2
"""

GENRE_MONTHLY_LISTENS_SQL = """
SELECT g.genre_id, g.name AS genre, strftime(l.listen_time, '%Y-%m') AS year_month,
       count(*) AS total_listens
FROM listening_logs l
JOIN songs s ON s.song_id = l.song_id
JOIN song_genres sg ON sg.song_id = l.song_id
JOIN genres g ON g.genre_id = sg.genre_id
GROUP BY 1, 2, 3
"""

SONG_LISTEN_COUNTS_SQL = """
SELECT song_id, count(*) AS listens FROM listening_logs GROUP BY song_id
"""

SONG_LISTEN_QUINTILES_SQL = """
SELECT song_id, listens,
       CAST(ntile(5) OVER (ORDER BY listens DESC, song_id) AS INTEGER) AS quintile
FROM (SELECT song_id, count(*) AS listens FROM listening_logs GROUP BY song_id)
"""

_ALBUM_GENRE_PLAYS = """
SELECT sg.genre_id, a.album_id, a.title, ar.name AS artist, count(*) AS listens
FROM listening_logs l
JOIN songs s ON s.song_id = l.song_id
JOIN song_genres sg ON sg.song_id = s.song_id
JOIN genres g ON g.genre_id = sg.genre_id
JOIN albums a ON a.album_id = s.album_id
JOIN artists ar ON ar.artist_id = a.artist_id
{where}
GROUP BY sg.genre_id, a.album_id, a.title, ar.name
"""

TOP_ROCK_ALBUM_SQL = """
SELECT title AS album, artist, sum(listens)::BIGINT AS listens
FROM ({inner}) GROUP BY album_id, title, artist
ORDER BY listens DESC, album_id LIMIT 1
""".format(inner=_ALBUM_GENRE_PLAYS.format(where="WHERE g.name = 'Rock'"))

TOP_ALBUM_PER_GENRE_SQL = """
SELECT p.genre_id, g.name AS genre, p.title AS album, p.artist, p.listens
FROM (SELECT *, row_number() OVER (PARTITION BY genre_id ORDER BY listens DESC, album_id) AS rn
      FROM ({inner})) p
JOIN genres g ON g.genre_id = p.genre_id
WHERE rn = 1
""".format(inner=_ALBUM_GENRE_PLAYS.format(where=""))

_HITS = """
WITH played AS (
  SELECT s.song_id, a.artist_id, count(*) AS listens
  FROM listening_logs l
  JOIN songs s ON s.song_id = l.song_id
  JOIN albums a ON a.album_id = s.album_id
  JOIN artists ar ON ar.artist_id = a.artist_id
  GROUP BY s.song_id, a.artist_id),
bucketed AS (
  SELECT *, ntile(5) OVER (ORDER BY listens DESC, song_id) AS bucket FROM played)
SELECT b.artist_id, ar.name AS artist, count(*) AS top_songs
FROM bucketed b JOIN artists ar ON ar.artist_id = b.artist_id
WHERE bucket = 1
GROUP BY b.artist_id, ar.name
"""

HIT_SONGS_PER_ARTIST_SQL = _HITS

TOP_HIT_ARTIST_SQL = f"""
SELECT artist, top_songs FROM ({_HITS}) ORDER BY top_songs DESC, artist_id LIMIT 1
"""

REGION_TOP_SONGS_SQL = """
SELECT region, CAST(rnk AS INTEGER) AS rank, song_id, listens FROM (
  SELECT region, song_id, listens,
         row_number() OVER (PARTITION BY region ORDER BY listens DESC, song_id) AS rnk
  FROM (SELECT region, song_id, count(*) AS listens FROM listening_logs GROUP BY 1, 2))
WHERE rnk <= 10
"""

UNPLAYED_SONGS_SQL = """
SELECT s.song_id, s.album_id FROM songs s
WHERE NOT EXISTS (SELECT 1 FROM listening_logs l WHERE l.song_id = s.song_id)
"""

GENRE_SHARE_BY_REGION_MONTH_SQL = """
SELECT region, year_month, genre_id, genre, listens,
       listens / sum(listens) OVER (PARTITION BY region, year_month) AS share
FROM (
  SELECT l.region, strftime(l.listen_time, '%Y-%m') AS year_month, g.genre_id, g.name AS genre,
         count(*) AS listens
  FROM listening_logs l
  JOIN songs s ON s.song_id = l.song_id
  JOIN song_genres sg ON sg.song_id = l.song_id
  JOIN genres g ON g.genre_id = sg.genre_id
  WHERE l.region IS NOT NULL AND l.listen_time IS NOT NULL
  GROUP BY 1, 2, 3, 4)
"""
