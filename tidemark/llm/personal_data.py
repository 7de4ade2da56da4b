"""Find personal data in texts: addresses, card and phone numbers.

Four strict formats are always reported. Beside them, loose patterns propose anything else that
resembles a number or an address. Boosted trees learn from the strict matches what personal
data looks like apart from the marks that make a match strict: how the digits are grouped, how
an address ends, which words come before. Proposals that look the same are reported too. All
steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import fold, id_and_text, read_table, staged

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and the check of the character before keep long runs linear; they match
# what the plain formats match. A card needs its 16 digits to match at all.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

NEEDS = {"email": "@", "ip": ".", "phone": "+"}

# Generators of proposals: numbers of seven digits or more, and spelt-out addresses.
NUMBER = r"(?<![0-9A-Za-z+(])[+(]{0,2}[0-9](?:[\x20().-]{0,2}[0-9]){6,}+(?![0-9A-Za-z])"
ADDRESS = (rf"(?<!{_LOCAL}){_LOCAL}++\x20?(?:@|[(\[]at[)\]]|at(?=\x20))\x20?"
           r"[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]]|dot(?=\x20))\x20?[A-Za-z0-9-]++)++")
CARD_DIGITS = 14

# Usual ends of an address.
ENDING = r"(?:com|org|net|edu|gov|info|[a-z]{2})$"

# Words before a proposal that say what it is, or that it is something harmless.
CONTEXT = (
    "(?i)(phone|tel|call|fax|mobile)",
    "(?i)(card|visa|credit|payment)",
    "(?i)(mail|contact|write)",
    "(?i)(order|invoice|isbn|version|serial|total)",
)
CONTEXT_CHARS = 30

# Least share of strict matches among look-alikes for which a proposal is ever reported.
MIN_SCORE = 0.05

# Matches whose positions are summed at a time.
BLOCK = 128

# Stands for the characters of strict matches where the loose patterns search.
MASK = "\0"

_KIND_CODES = {"email": 1, "card": 2, "phone": 3}
_FEATURE_BITS = 4
_FEATURES = 5 + len(CONTEXT)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _walk(parts: Column, start: Column) -> Column:
    """``start, end, value, before`` of matches that follow each other from ``start``."""
    nothing = F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string>>)")
    return F.aggregate(
        parts, F.struct(start.alias("at"), nothing.alias("found")),
        lambda done, p: F.struct(
            (done["at"] + p["gap"] + F.length(p["value"])).alias("at"),
            F.concat(done["found"], F.array(F.struct(
                (done["at"] + p["gap"]).alias("start"),
                (done["at"] + p["gap"] + F.length(p["value"])).alias("end"),
                p["value"].alias("value"), p["before"].alias("before")))).alias("found")),
        lambda done: done["found"])


def located(pattern: str, needs: str = "", text: str = "text") -> Column:
    """``start, end, value, before`` of every match in a text column, in code points.

    The text between the matches gives their positions. They are summed in blocks, so that
    the time stays in proportion to the matches in very long texts.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.filter(F.zip_with(F.split(text, pattern, -1), matches, lambda gap, value: F.struct(
        F.length(gap).alias("gap"), value.alias("value"),
        F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"))), lambda p: p["value"].isNotNull())
    blocks = _bound(parts, lambda p: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(p) - 1) / BLOCK).cast("int")),
        lambda b: F.slice(p, b * BLOCK + 1, F.lit(BLOCK))))

    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda n, p: n + p["gap"] + F.length(p["value"]))

    def starts(blocks: Column) -> Column:
        return F.aggregate(blocks, F.array(F.lit(0)), lambda done, block: F.concat(
            done, F.array(F.element_at(done, -1) + length(block))))

    walked = _bound(blocks, lambda b: F.flatten(F.zip_with(
        b, F.slice(starts(b), F.lit(1), F.size(b)), _walk)))
    # Most texts lack the one character that an email or a phone number can't do without.
    return F.when(F.col(text).contains(needs) & F.col(text).rlike(pattern), walked).otherwise(
        F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string>>)"))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the check digit of a card number is right."""
    doubled = F.transform(
        F.split(F.reverse(digits(value)), ""),
        lambda d, i: F.when(i % 2 == 0, d.try_cast("int")).otherwise(
            (d.try_cast("int") * 2) % 10 + F.floor(d.try_cast("int") * 2 / 10).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, "\\."), lambda x: F.coalesce(x.try_cast("int") <= 255, F.lit(False))),
    "card": lambda v: (F.length(digits(v)) <= 19) & passes_luhn(v),
    "phone": lambda v: F.length(digits(v)).between(8, 15),
}


def strict_matches(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and one array of checked matches for each kind."""
    return id_and_text(docs).select("doc_id", "text", *map(_checked, KINDS))


def _checked(kind: str) -> Column:
    check = CHECKS[kind]
    return F.filter(located(PATTERNS[kind], NEEDS.get(kind, "")), lambda m: check(m["value"])).alias(kind)


def _masked(kind: str) -> Column:
    """``rest`` with the strict matches of a kind masked, all positions kept."""
    pattern, check = PATTERNS[kind], CHECKS[kind]
    matches = F.regexp_extract_all("rest", F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split("rest", pattern, -1), matches, lambda gap, value: F.concat(
        gap, F.coalesce(F.when(check(value), F.repeat(F.lit(MASK), F.length(value))).otherwise(value),
                        F.lit(""))))
    return F.when(F.col("rest").contains(NEEDS.get(kind, "")) & F.col("rest").rlike(pattern),
                  F.array_join(pieces, "")).otherwise(F.col("rest"))


def _features(kind: Column, m: Column) -> Column:
    """Format and context of a match as one number, four bits for each feature.

    A country code, an at sign and the exact number of a card's digits make a match strict, so
    the trees never see them.
    """
    value = m["value"]
    number = F.regexp_replace(value, r"^\+[0-9]{1,3}(?:[\x20.-]+|(?=\())", "")
    formats = {
        "email": [value.rlike(ENDING), value.rlike(r"\.\x20"), value.rlike(r"(?i)\bat\b.*\.")],
        "card": [passes_luhn(value), value.rlike(r"[\x20-]")],
        "phone": [F.length(digits(number)), F.length(F.regexp_extract(number, "[0-9]+", 0)),
                  F.length(F.regexp_extract(number, "[0-9]+$", 0)), number.contains("(")],
    }

    def packed(features: list[Column], first: int) -> Column:
        code = F.lit(0).cast("long")
        for place, feature in enumerate(features, first):
            small = F.least(feature.cast("long"), F.lit((1 << _FEATURE_BITS) - 1))
            code = code + F.shiftleft(small, place * _FEATURE_BITS)
        return code

    layout = F.lit(None).cast("long")
    for name, features in formats.items():
        layout = F.when(kind == name, packed([F.lit(_KIND_CODES[name]), *features], 0)).otherwise(layout)
    return layout + packed([m["before"].rlike(word) for word in CONTEXT], 5)


def proposals(strict: DataFrame) -> DataFrame:
    """``doc_id``, the strict matches of each kind, and ``proposed``: what the loose patterns
    find where no strict match lies.

    All come with position, kind and features instead of their text, and are written to the
    shared work folder, so that texts are searched once.
    """
    masked = strict.withColumn("rest", F.col("text"))
    for kind in KINDS:
        masked = masked.withColumn("rest", _masked(kind))

    def judged(kind):
        return lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"),
                                  kind(m).alias("kind"), _features(kind(m), m).alias("features"))

    found = masked.select("doc_id", *(F.transform(k, judged(_always(k))).alias(k) for k in KINDS), F.concat(
        F.transform(located(ADDRESS, text="rest"), judged(lambda m: F.lit("email"))),
        F.transform(located(NUMBER, text="rest"), judged(lambda m: F.when(
            F.length(digits(m["value"])) >= CARD_DIGITS, "card").otherwise("phone")))).alias("proposed"))
    return staged(found, "personal-data-spans")


def _always(kind: str):
    return lambda m: F.lit(kind)


def accepted_features(proposed: DataFrame, min_score: float = MIN_SCORE) -> list[int]:
    """The features whose proposals are reported.

    Strict matches and proposals of all documents are counted by features first, so the trees
    are fitted on a table whose size is bounded by the number of different features. They give
    the share of strict matches among look-alikes. Personal data in a loose format counts as
    not strict, so that share is below 1 even for certain finds: the threshold is half of what
    strict matches of the same kind reach in one fold of documents, which the fit leaves out.
    """
    def strict(kind: str) -> Column:
        return F.transform(kind, lambda m: F.struct(m["features"].alias("features"), F.lit(1.0).alias("label")))

    examples = F.concat(*map(strict, _KIND_CODES), F.transform("proposed", lambda m: F.struct(
        m["features"].alias("features"), F.lit(0.0).alias("label"))))
    counts = staged(
        proposed.select((F.coalesce(fold(F.col("doc_id")), F.lit(1)) == 0).alias("calibrates"),
                        F.inline(examples))
        .groupBy("features", "label", "calibrates").count(), "personal-data-counts")
    fitted = counts.where("NOT calibrates")
    if fitted.select("label").distinct().count() < 2:
        return []
    each = F.array(*(F.shiftright("features", i * _FEATURE_BITS).bitwiseAND((1 << _FEATURE_BITS) - 1)
                     .cast("double") for i in range(_FEATURES)))
    vector = array_to_vector(each).alias("vector")
    trees = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="count", maxIter=10,
                          maxDepth=4, seed=7)
    model = trees.fit(fitted.select(vector, "label", F.col("count").cast("double")).coalesce(1))
    scored = model.transform(counts.select("*", vector)).select(
        "features", "label", "calibrates", "count",
        F.col("features").bitwiseAND((1 << _FEATURE_BITS) - 1).alias("kind"),
        vector_to_array("probability")[1].alias("score"))
    reached = scored.where("calibrates AND label = 1").groupBy("kind").agg(
        (F.sum(F.col("score") * F.col("count")) / F.sum("count")).alias("reached"))
    return [r.features for r in scored.where("label = 0").join(reached, "kind")
            .where(F.col("score") >= F.greatest(F.lit(min_score), F.col("reached") / 2))
            .select("features").distinct().collect()]


def find(docs: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """Personal data of every whole text; a missing text has none.

    ``spans`` lists ``kind:start:end`` by kind, then start, in code points, the end exclusive.
    ``base_sha256`` digests the list of the strict formats alone. The loose patterns add spans
    only where no strict match lies; which of them count is learned from ``examples``, by
    default the documents themselves. Without any strict match to learn from, none is added.
    """
    proposed = proposals(strict_matches(docs))
    accepted = accepted_features(proposed if examples is None else proposals(strict_matches(examples)))

    def added(kind: str) -> Column:
        return F.transform(F.filter("proposed", lambda m: (m["kind"] == kind)
                                    & m["features"].isin(accepted)), _span)

    def listed(kind: str, spans: Column) -> Column:
        return F.transform(F.array_sort(spans), lambda m: F.concat_ws(
            ":", F.lit(kind), m["start"].cast("string"), m["end"].cast("string")))

    strict = {k: F.transform(k, _span) for k in KINDS}
    return proposed.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.array_join(F.concat(*(listed(k, s) for k, s in strict.items())), ","), 256)
        .alias("base_sha256"),
        F.array_join(F.concat(*(listed(k, F.concat(s, added(k))) for k, s in strict.items())), ",")
        .alias("spans"))


def _span(m: Column) -> Column:
    return F.struct(m["start"].alias("start"), m["end"].alias("end"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find(read_table(spark, tables_dir, "documents"))
