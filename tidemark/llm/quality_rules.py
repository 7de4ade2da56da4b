"""Quality rules kept as a ledger: each document gets its measurements and one bit per
failed rule, so policies can be changed and compared without reading the texts again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import id_and_text, read_table

# Each rule's bit and the condition under which a document fails it.
RULES: dict[str, tuple[int, str]] = {
    "few_words": (1, "n_words < 50"),
    "repeated_windows": (2, "100 * n_repeat_words > 50 * n_words"),
    "many_symbols": (4, "10 * n_symbols > n_words"),
    "repeated_lines": (8, "2 * n_dup_lines > n_lines"),
    "odd_word_length": (16, "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
}

# A policy is the set of rules that reject a document; published versions never change.
POLICIES: dict[str, int] = {
    "base": 1 | 2,
    "strict": 1 | 2 | 4 | 8 | 16,
}


def _window_keys(words: Column) -> Column:
    """Hashes of all 3-word windows, in text order."""
    keys = F.transform(
        words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(keys, 1, F.greatest(F.size(words) - 2, F.lit(0)))


def measure(docs: DataFrame) -> DataFrame:
    """Measurements of every whole text; a missing text measures as an empty one.

    Windows are compared by 64-bit hash within one document. Sorting each document's
    window hashes puts equal windows side by side, so a text costs n log n and no shuffle.
    """
    split = id_and_text(docs).select(
        "doc_id",
        F.filter(F.split("text", "[\\x20\\x09-\\x0D]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"),
        F.length(F.regexp_replace("text", "[\\x20\\x09-\\x0D]+", "")).cast("long")
        .alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"))
    hashed = split.select(
        "doc_id", "word_chars", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _window_keys(F.col("words")).alias("windows"))
    placed = hashed.withColumn("windows", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("key"), i.alias("at")))),
    ))
    w = F.col("windows")
    seen_twice = F.filter(w, lambda x, i: F.coalesce(F.get(w, i + 1)["key"] == x["key"], F.lit(False))
                          | F.coalesce(F.get(w, i - 1)["key"] == x["key"], F.lit(False)))
    starts = placed.withColumn("windows", F.sort_array(F.transform(seen_twice, lambda x: x["at"])))
    # A repeated window covers three words, or fewer when the next one starts inside it.
    cover = F.transform(w, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(w, i + 1) - at, F.lit(3))))
    return starts.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(cover, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0).cast("long"))
    ).drop("windows")


def ledger(measured: DataFrame) -> DataFrame:
    """Add ``failed_rules``: one bit for every rule that the measurements break."""
    bits = [F.when(F.expr(condition), F.lit(bit)).otherwise(F.lit(0))
            for bit, condition in RULES.values()]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return measured.withColumn("failed_rules", mask.cast("long"))


def passes(policy: str) -> Column:
    return F.col("failed_rules").bitwiseAND(F.lit(POLICIES[policy])) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents it rejects, and those that only it rejects.

    Documents are first counted per bit pattern, of which there are at most 2 to the number
    of rules, so any policy's ablation costs one small aggregation.
    """
    active = POLICIES[policy]
    names = [F.struct(F.lit(name).alias("rule"), F.lit(bit).cast("long").alias("bit"))
             for name, (bit, _) in RULES.items() if bit & active]
    patterns = entries.groupBy(
        F.col("failed_rules").bitwiseAND(F.lit(active)).alias("pattern")).count()
    per_rule = patterns.select("pattern", "count", F.inline(F.array(*names)))
    return per_rule.groupBy("rule").agg(
        F.sum(F.when(F.col("pattern").bitwiseAND(F.col("bit")) != 0, F.col("count"))
              .otherwise(0)).alias("rejected"),
        F.sum(F.when(F.col("pattern") == F.col("bit"), F.col("count")).otherwise(0))
        .alias("rejected_by_it_alone"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base and the strict policy."""
    entries = ledger(measure(read_table(spark, tables_dir, "documents")))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("strict").alias("kept"),
        "n_lines", "failed_rules")
