"""Mix document sources to target weights by handing out equal-token blocks.

Every source gets a share of all words, whole blocks are handed out by highest quotients
(Sainte-Laguë), first to sources and then to each source's shards. Every shard spends its blocks
in one run from the start of a seeded order of its documents, so at most one document of a shard is
cut. A source may be repeated up to three times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import WORD, read_table, staged, word_count

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_WORDS = 2_000_000


def document_sizes(docs: DataFrame, *carried: Column) -> DataFrame:
    """``doc_id, source, mark, size``: the words of every whole text; a missing text has none.

    ``mark`` tells documents apart that have no id or share one.
    """
    return docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("mark"), word_count(
        F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("size"), *carried)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source, source_size, target``: each source's share of all words.

    Sources take the weights in turn, ordered by code point with a missing source last. No
    target passes ``MAX_REPEATS`` times its source; the excess goes to the others by weight.
    Sources are walked from the one that fills up first, so the share per unit of weight is
    known when the first source that does not fill up is reached. The windows without a
    partition see one row per source, never documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = totals.select(
        "source", "source_size", (MAX_REPEATS * F.col("source_size")).alias("cap"),
        F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1)
        .alias("weight"))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    walked = weighted.select(
        "*", F.row_number().over(fill).alias("turn"),
        ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
         / (F.sum("weight").over(everything)
            - F.coalesce(F.sum("weight").over(before), F.lit(0)))).alias("share"))
    share = F.min_by(F.when(F.col("cap") > F.col("share") * F.col("weight"), F.col("share")),
                     F.when(F.col("cap") > F.col("share") * F.col("weight"), F.col("turn")))
    return walked.select("source", "source_size", F.least(
        F.col("cap").cast("double"),
        F.coalesce(share.over(everything), F.lit(0.0)) * F.col("weight")).alias("target"))


def apportion(claims: DataFrame, seats: str, within: list[str]) -> DataFrame:
    """Give ``seats`` whole blocks to rows by highest quotients ``claim / (2 * won + 1)``.

    ``seats`` names a column that is equal in all rows of a group. A divisor that cannot
    overshoot settles all but a few seats at once, and one that cannot fall short bounds the
    rest, so only about two candidate seats per row are ranked. Ties go by ``tie``.
    """
    group = Window.partitionBy(*within)
    total, rows = F.sum("claim").over(group), F.count(F.lit(1)).over(group)
    sized = claims.select("*", total.alias("_total"), rows.alias("_rows"))

    def won(offset):
        return F.floor(F.col("claim") * F.greatest(F.col(seats) + offset, F.lit(0.0))
                       / F.col("_total") + 0.5)

    safe = F.when(F.col("_total") > 0, won(-F.col("_rows") / 2.0)).otherwise(0).cast("long")
    most = F.when(F.col("_total") > 0, won(F.col("_rows") / 2.0) + 1).otherwise(0).cast("long")
    # Half a seat is what rounding gives away to a row whose claim is too small for one.
    safe = F.when(F.col(seats) > F.col("_rows") / 2.0, safe).otherwise(F.lit(0).cast("long"))
    bounded = sized.select("*", safe.alias("_safe"), most.alias("_most"))
    left = F.col(seats) - F.sum("_safe").over(group)
    open_seats = (
        bounded.select("*", left.alias("_left"))
        .select("*", F.explode_outer(F.when(
            F.col("_most") > F.col("_safe"), F.sequence("_safe", F.col("_most") - 1))).alias("_nth")))
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(
        (F.col("claim") / (2 * F.col("_nth") + 1)).desc_nulls_last(), "tie"))
    taken = open_seats.select("*", ((rank <= F.col("_left")) & F.col("_nth").isNotNull())
                              .cast("long").alias("_extra"))
    keep = [c for c in claims.columns if c not in within]
    return taken.groupBy(*within, *keep).agg(
        (F.first("_safe") + F.sum("_extra")).alias("quota"))


def shard_quotas(targets: DataFrame, shards: DataFrame, block_words: int) -> DataFrame:
    """``source_key, shard, shard_size, n_blocks, quota``: whole blocks for every shard."""
    blocks = F.greatest(F.lit(1.0), F.round(F.col("source_size") / block_words))
    claims = targets.where("source_size > 0").select(
        F.lit(0).alias("all"), "source_key", F.col("source_key").alias("tie"),
        (F.col("target") * blocks / F.col("source_size")).alias("claim"))
    seats = Window.partitionBy("all")
    per_source = apportion(
        claims.select("*", F.round(F.sum("claim").over(seats)).alias("seats")), "seats", ["all"]
    ).select("source_key", F.col("quota").alias("source_quota"))
    n_blocks = F.greatest(F.lit(1.0), F.round(F.col("shard_size") / block_words)).cast("long")
    sized = shards.where("shard_size > 0").select("*", n_blocks.alias("n_blocks"))
    per_shard = apportion(
        sized.join(per_source, "source_key").select(
            "*", F.col("n_blocks").cast("double").alias("claim"), F.col("shard").alias("tie")),
        "source_quota", ["source_key"])
    return per_shard.select(
        "source_key", "shard", "shard_size", "n_blocks",
        F.least("quota", MAX_REPEATS * F.col("n_blocks")).alias("quota"))


def mix(docs: DataFrame, seed: int = 17, weights: tuple[int, ...] = WEIGHTS,
        block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS,
        carried: tuple[Column, ...] = ()) -> DataFrame:
    """What the mix takes of every document.

    Returns ``doc_id, size, source_size, target, full_copies, taken``: the document is taken
    ``full_copies`` times whole, and what ``taken`` has beyond that are its first words once more.
    Documents without words take part with nothing taken. The same input and seed give the same
    result. Columns of ``docs`` that are ``carried`` come last.
    """
    # A missing source becomes a key of its own that no name can equal.
    key = F.struct(F.col("source").isNull().alias("missing"),
                   F.coalesce("source", F.lit("")).alias("name"))
    sizes = staged(document_sizes(docs), "mix-sizes")
    targets = staged(source_targets(sizes, weights).withColumn("source_key", key)
                     .withColumn("n_shards", F.ceil(F.col("source_size") / shard_words)),
                     "mix-targets")

    def placed(documents: DataFrame) -> DataFrame:
        return documents.withColumn("source_key", key).drop("source").join(
            targets.drop("source"), "source_key").withColumn(
            "shard", F.pmod(F.xxhash64("mark", F.lit(seed)), F.greatest("n_shards", F.lit(1))))

    shards = placed(sizes).groupBy("source_key", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = shard_quotas(targets, shards, block_words)

    order = Window.partitionBy("source_key", "shard").orderBy(
        F.xxhash64("mark", F.lit(seed + 1)), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    documents = document_sizes(docs, *carried) if carried else sizes
    laid = placed(documents).withColumn("first_word", F.sum("size").over(order) - F.col("size"))
    once_more = F.expr("(quota % n_blocks) * shard_size div n_blocks") - F.col("first_word")
    return laid.join(quotas, ["source_key", "shard"], "left").select(
        "doc_id", "size", "source_size", "target", F.expr("quota div n_blocks").alias("full_copies"),
        F.greatest(F.lit(0), F.least("size", once_more)).alias("once_more"),
        *(c for c in documents.columns if c not in sizes.columns)
    ).withColumn("taken", F.coalesce(
        F.col("full_copies") * F.col("size") + F.col("once_more"), F.lit(0).cast("long"))).drop("once_more")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus in the columns of ``docs``: whole copies, then the partly taken text.

    The cut text keeps each taken word with the white space after it. ``n_chars`` follows the
    text where the table has it.
    """
    row = F.struct(*docs.columns).alias("_row")
    plan = mix(docs, carried=(row,), **options).where("taken > 0").select(
        "_row.*", F.struct("size", "full_copies", "taken").alias("_mix"))
    partial = F.expr("_mix.taken - _mix.full_copies * _mix.size")
    whole = F.col("_copy") < F.col("_mix.full_copies")
    copies = plan.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.col("_mix.full_copies").cast("int")))).where(
        whole | (partial > 0))
    words = F.regexp_extract_all("text", F.lit(f"{WORD}[\\x20\\x09-\\x0D]*"), F.lit(0))
    cut = F.array_join(F.slice(words, 1, partial.cast("int")), "")
    text = F.when(~whole & (partial < F.col("_mix.size")), cut).otherwise(F.col("text"))
    out = copies.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document when sources weigh 5, 2 and 1 in turn."""
    return mix(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")
