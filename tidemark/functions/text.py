"""Text-cleaning column expressions. All run inside the JVM; none is a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() treats as whitespace: ASCII controls \t \n \v \f \r,
# the file/group/record/unit separators U+001C-U+001F, space, NEL, no-break space, Ogham
# space mark, the U+2000-U+200A spaces, line and paragraph separators, narrow no-break space,
# medium mathematical space and the ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Latin letters that look like Cyrillic ones, and the Cyrillic letters they become, in the
# same order. The map is deliberately uneven: n and y have no upper-case entry, and T, H, B
# have no lower-case entry.
HOMOGLYPH_LATIN = "aeopcxynkmAEOPCXTHBMK"
HOMOGLYPH_CYRILLIC = "аеорсхункмАЕОРСХТНВМК"

# Honorifics removed from the front of a customer name when whitespace follows them.
HONORIFICS = ("г-н", "г-жа", "проф.", "д-р", "mr.", "mrs.", "ms.")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove leading and trailing Unicode whitespace (Python ``str.strip`` semantics)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def fold_homoglyphs(c) -> Column:
    """Replace Latin look-alike letters with their Cyrillic twins, case-sensitively."""
    return F.translate(_col(c), HOMOGLYPH_LATIN, HOMOGLYPH_CYRILLIC)


def normalize_email(c) -> Column:
    """Strip and lower-case an e-mail address; it is not validated."""
    return F.lower(strip_text(c))


def strip_honorific(c) -> Column:
    """Drop one leading honorific (any case, Cyrillic included) that whitespace follows."""
    alternatives = "|".join(h.replace(".", r"\.") for h in HONORIFICS)
    return F.regexp_replace(_col(c), rf"(?iU)^(?:{alternatives})[\s\x1C-\x1F]+", "")


def title_case(c) -> Column:
    """Upper-case the first letter of every maximal run of letters and lower-case the rest.

    Spark's ``initcap`` only starts words after spaces, so the value is split into letter
    runs and non-letter runs, each run is capitalised, and the pieces are joined again.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    )


def clean_full_name(c) -> Column:
    """Strip, drop an honorific, strip again and title-case a person's name."""
    return title_case(strip_text(strip_honorific(strip_text(c))))


def normalize_phone(c) -> Column:
    """Normalise a Russian phone number to the ``+7`` form without validating it.

    NULL, blank or ``UNKNOWN`` (after stripping) become NULL; spaces, hyphens and brackets
    are deleted; an 11-character number starting with ``8`` gets ``+7`` instead of the ``8``;
    any other number not starting with ``+`` gets ``+7`` in front.
    """
    raw = _col(c)
    stripped = strip_text(raw)
    compact = F.translate(raw, " -()", "")
    normalized = (
        F.when(compact.startswith("8") & (F.length(compact) == 11),
               F.concat(F.lit("+7"), F.substring(compact, 2, 10)))
        .when(compact.startswith("+"), compact)
        .otherwise(F.concat(F.lit("+7"), compact))
    )
    return F.when(raw.isNull() | stripped.isin("", "UNKNOWN"), F.lit(None).cast("string")) \
        .otherwise(normalized)


def fill_default(c, default: str = "unknown") -> Column:
    """NULL or the empty string become ``default``; whitespace-only text is kept."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(default))
