"""Parsing column expressions: keys, numbers, booleans, timestamps and months.

Each parser returns NULL for text it does not accept instead of failing the job, so a bad
value in a 100 TB export never stops a run. All use built-in expressions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import strip_text

# Text that pandas-style readers treat as a missing value; a field whose whole text is one
# of these becomes NULL when read.
MISSING_VALUE_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Words accepted as booleans (after stripping, case ignored).
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

_KEY_RE = r"^[+-]?[0-9]+(\.0+)?$"
_NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_WIDE_DECIMAL = "decimal(38,18)"

# The usual spellings. Such text is cast at once, several times faster than by the general rules,
# which give the same value.
_PLAIN_WHOLE = r"^[0-9]{1,18}\z"
_PLAIN_QUANTITY = r"^[0-9]{1,7}\z"
_PLAIN_PRICE = r"^[0-9]{1,8}(\.[0-9]{1,2})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c) -> Column:
    """NULL when the whole text is a missing-value token, else the text unchanged."""
    col = _col(c)
    return F.when(col.isin(*MISSING_VALUE_TOKENS), F.lit(None).cast("string")).otherwise(col)


def parse_key(c) -> Column:
    """Integer ID from text: stripped digits, optionally with an all-zero fraction ('7.0').

    Anything else, and values outside the bigint range, give NULL.
    """
    s = strip_text(c)
    whole = F.regexp_extract(s, r"^([+-]?[0-9]+)", 1)
    general = F.when(s.rlike(_KEY_RE), whole.try_cast("bigint"))
    return F.when(_col(c).rlike(_PLAIN_WHOLE), _col(c).try_cast("bigint")).otherwise(general)


def parse_number_exact(c) -> Column:
    """A decimal number with optional sign, fraction and exponent, unrounded; else NULL.

    '1e3' is 1000. Comma decimals, 'NaN', '-' and words are rejected. Parsing never goes
    through double, so no binary rounding creeps into money.
    """
    s = strip_text(c)
    return F.when(s.rlike(_NUMBER_RE), s.try_cast(_WIDE_DECIMAL))


def round_cents(c, precision: int = 18) -> Column:
    """Round half-up to two decimals and narrow to ``decimal(precision, 2)``; NULL on overflow."""
    return F.round(_col(c), 2).try_cast(f"decimal({precision},2)")


def parse_money(c) -> Column:
    """Parse a number and round it half-up to cents as ``decimal(18,2)``."""
    return F.when(_col(c).rlike(_PLAIN_PRICE), _col(c).try_cast("decimal(18,2)")) \
        .otherwise(round_cents(parse_number_exact(c)))


def parse_whole(c) -> Column:
    """A parsed number when it is whole, as bigint; fractions and junk give NULL."""
    n = parse_number_exact(c)
    return F.when(_col(c).rlike(_PLAIN_WHOLE), _col(c).try_cast("bigint")) \
        .otherwise(F.when(n == F.floor(n), n.try_cast("bigint")))


def _move_nine_places(x: Column) -> Column:
    """``x / 10^9`` cut, not rounded, after 18 decimals."""
    nano = F.lit(Decimal("0.000000001"))
    return ((x - x % nano).cast("decimal(28,9)") * nano).cast("decimal(38,18)")


def _exact_product(q: Column, p: Column) -> Column:
    """Product of two ``decimal(38,18)`` numbers, rounded half-up to cents.

    No decimal type holds all decimals of such a product, and rounding a factor or the product
    early can move a cent. Rounding half-up only looks at the third decimal, so later ones may be
    cut off: one factor is taken in pieces of nine digits, and the partial products are added up
    from the least piece. Factors of a billion or more are multiplied as far as one type can hold.
    """
    left = F.abs(q).try_cast("decimal(27,18)")
    rest = F.abs(p).try_cast("decimal(27,18)")
    product = None
    pieces = []
    for _ in range(3):
        piece = F.floor(rest).cast("decimal(9,0)")
        pieces.append(piece)
        rest = ((rest - piece).cast("decimal(18,18)") * 1_000_000_000).cast("decimal(27,18)")
    for piece in reversed(pieces):
        part = left * piece
        product = part if product is None else part + _move_nine_places(product)
    signed = F.when((q < 0) != (p < 0), -product).otherwise(product)
    return F.coalesce(round_cents(signed), round_cents(F.try_multiply(q, p)))


def line_amount(quantity, unit_price) -> Column:
    """Exact product of two parsed numbers, rounded half-up to cents; NULL if either is.

    Whole quantities and prices in cents, the usual case, are multiplied at once. The long general
    rule is applied inside ``transform``, which keeps it out of the code that runs for every row:
    with it, that code is too long to be compiled and slows down all columns beside this one.
    """
    plain = _col(quantity).rlike(_PLAIN_QUANTITY) & _col(unit_price).rlike(_PLAIN_PRICE)
    cents = _col(quantity).try_cast("decimal(7,0)") * _col(unit_price).try_cast("decimal(10,2)")
    factors = F.struct(parse_number_exact(quantity).alias("q"), parse_number_exact(unit_price).alias("p"))
    general = F.transform(F.array(factors), lambda f: _exact_product(f["q"], f["p"]))
    return F.when(plain, cents.cast("decimal(18,2)")).otherwise(F.element_at(general, 1))


def parse_bool(c) -> Column:
    """Boolean from common yes/no words, case-insensitively; anything else is NULL."""
    s = F.lower(strip_text(c))
    return F.when(s.isin(*TRUE_WORDS), F.lit(True)).when(s.isin(*FALSE_WORDS), F.lit(False))


def parse_timestamp(c) -> Column:
    """Timestamp (no zone) from the date layouts found in the retail exports.

    Accepted dates: ``yyyy-M-d``, ``d.M.yyyy``, ``M/d/yyyy`` and ``yyyy/M/d``, optionally
    followed by a space or ``T`` and ``H:mm`` or ``H:mm:ss``. Impossible dates such as
    2021-02-30 or 32.13.2024 and any other text give NULL. The value is rewritten to the
    ISO layout with regular expressions and then cast strictly, so no format is guessed
    from other rows and the result does not depend on the session time zone.
    """
    s = _col(c)
    time = r"([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?\z"
    parsed = F.when(s.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}" + time), s.try_cast("timestamp_ntz"))
    for date, iso in ((r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})", "$3-$2-$1"),
                      (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "$3-$1-$2"),
                      (r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", "$1-$2-$3")):
        parsed = parsed.when(s.rlike(date + time), F.regexp_replace(s, date, iso).try_cast("timestamp_ntz"))
    return parsed


def year_month(c) -> Column:
    """``yyyy-MM`` text of a timestamp or date; NULL stays NULL."""
    return F.date_format(_col(c), "yyyy-MM")


def month_start(year, month) -> Column:
    """First day of the month; an impossible month raises an error under ANSI mode."""
    return F.make_date(_col(year), _col(month), F.lit(1))


def round_half_even(c) -> Column:
    """Round to a whole number, halves to even, as bigint."""
    return F.bround(_col(c), 0).cast("bigint")


def row_snapshot(columns: list[str]) -> Column:
    """The row's values as a map of column name to text (NULL stays NULL)."""
    pairs = []
    for name in columns:
        pairs.extend([F.lit(name), F.col(name).cast("string")])
    return F.create_map(*pairs)
