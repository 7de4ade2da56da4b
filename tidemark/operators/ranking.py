"""Global ordering operators that avoid a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task. Here the rows
are range-partitioned by the sort key instead, numbered inside each partition, and shifted
by the sizes of the partitions before them. Only the per-partition counts (one row per
partition) are combined, and their table never grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_positions(df: DataFrame, order: list[Column], out: str = "position",
                     total: str | None = None) -> DataFrame:
    """Add the dense 0-based position of each row in the total ``order``.

    ``order`` must be a total order (add a unique tie-breaker). The sorted data is
    checkpointed to the shared checkpoint folder so that partition numbering is fixed
    before it is counted; this also cuts the lineage for long jobs. When ``total`` is given,
    the row count is added under that name.
    """
    from tidemark.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("__p", F.spark_partition_id())
        .withColumn("__m", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"), F.min("__m").alias("__m0"))
    before = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding,
                                                    Window.unboundedFollowing)
    sizes = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    if total:
        sizes = sizes.withColumn(total, F.sum("__n").over(everything).cast("bigint"))
    keep = ["__p", "__off", "__m0"] + ([total] if total else [])
    out_df = tagged.join(sizes.select(*keep), "__p")
    out_df = out_df.withColumn(out, (F.col("__off") + F.col("__m") - F.col("__m0")).cast("bigint"))
    return out_df.drop("__p", "__m", "__off", "__m0")


def ntile_of_position(position: Column, n: Column, k: int) -> Column:
    """1-based bucket of a 0-based position among ``n`` rows split into ``k`` buckets.

    The first ``n mod k`` buckets hold one extra row, as SQL ``NTILE`` does.
    """
    q = F.floor(n / F.lit(k)).cast("bigint")
    r = n - q * F.lit(k)
    big = r * (q + 1)
    first_part = F.floor(position / (q + 1)) + 1
    second_part = r + F.floor((position - big) / F.when(q == 0, F.lit(1)).otherwise(q)) + 1
    return F.when(position < big, first_part).otherwise(second_part).cast("int")


def global_ntile(df: DataFrame, order: list[Column], k: int, out: str = "bucket") -> DataFrame:
    """Split rows into ``k`` equal-count buckets along a total order (distributed NTILE)."""
    ranked = global_positions(df, order, out="__pos", total="__total")
    return ranked.withColumn(out, ntile_of_position(F.col("__pos"), F.col("__total"), k)) \
        .drop("__pos", "__total")


def top_one_per_group(df: DataFrame, keys: list[str], score: list[Column],
                      payload: list[str]) -> DataFrame:
    """The best row per group by ``score`` (a tuple compared left to right, larger wins).

    Implemented as a ``max`` over a struct, so partial aggregation shrinks each group on
    the map side and a hot group never lands in one task whole.
    """
    packed = F.struct(*[s.alias(f"__s{i}") for i, s in enumerate(score)],
                      *[F.col(p) for p in payload])
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{p}").alias(p) for p in payload])
