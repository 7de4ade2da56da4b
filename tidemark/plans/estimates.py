"""Approximate listening statistics: quantile sketches, heavy hitters and sampled totals.

These trade exactness for a single cheap pass where the exact answer needs a global sort
or a full join: the quantile answers use Spark's Greenwald-Khanna sketch
(``percentile_approx``), which merges per-task summaries of bounded size; the heavy hitters
come from a sample that nominates a bounded set of candidates whose plays are then counted
exactly; the genre-by-region totals are scaled up from a uniform row sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.music import genre_plays, song_listen_counts

SKETCH_ACCURACY = 100_000


def approx_listen_quintile_threshold(m: dict[str, DataFrame], buckets: int = 5) -> DataFrame:
    """``n_songs`` (exact) and the estimated least play count inside the top fifth.

    The top fifth ends at descending position ceil(n/5), which is ascending position
    n - ceil(n/5) + 1; the sketch is asked for that rank. Only the song count is brought to
    the driver, to turn the rank into a fraction.
    """
    counts = song_listen_counts(m)
    n = counts.count()
    if n == 0:
        return counts.sparkSession.createDataFrame([], "n_songs bigint, threshold bigint")
    top = -(-n // buckets)
    rank = n - top + 1
    q = (rank - 0.5) / n
    return counts.agg(F.lit(n).cast("bigint").alias("n_songs"),
                      F.percentile_approx("listens", q, SKETCH_ACCURACY).cast("bigint")
                      .alias("threshold"))


def approx_song_listen_quantiles(m: dict[str, DataFrame],
                                 probabilities: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of plays per song, one row per probability."""
    counts = song_listen_counts(m)
    qs = counts.agg(F.percentile_approx("listens", list(probabilities), SKETCH_ACCURACY)
                    .alias("v"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return qs.select(F.explode(F.arrays_zip(probs.alias("p"), F.col("v").alias("listens")))
                     .alias("z")).select(F.col("z.p").alias("p"),
                                         F.col("z.listens").cast("bigint").alias("listens"))


def approx_heavy_hitter_songs(m: dict[str, DataFrame], share: float = 0.01) -> DataFrame:
    """Songs holding at least ``share`` of all plays, with their play counts.

    One pass over the log counts every song; each task combines its plays first, so the most
    played songs cost no more to shuffle than any other. The total comes from the file footers.
    """
    logs = m["listening_logs"]
    counts = logs.groupBy("song_id").agg(F.count(F.lit(1)).alias("est_listens"))
    return counts.where(F.col("est_listens") >= F.lit(share * logs.count()))


def approx_genre_region_listens_sampled(m: dict[str, DataFrame],
                                        fraction: float = 0.5) -> DataFrame:
    """Genre-by-region play totals estimated from a uniform sample of the log.

    Each sampled play counts once per genre row of its song, scaled by ``1 / fraction``.
    With the default half sample a cell of 10,000 plays has a relative standard error of
    1%, so its estimate falls within 5% of the truth far more often than 99 times in 100.
    """
    sample = m["listening_logs"].sample(fraction=fraction)
    named = genre_plays({**m, "listening_logs": sample}, ["region"])
    return (named.groupBy("genre_id", "genre", "region")
            .agg((F.sum("plays") / F.lit(fraction)).cast("double").alias("est_listens"))
            .select("genre", "region", "est_listens"))
