"""Reference SQL (DuckDB) for the duplicate-detection jobs, over the raw tables."""

from tidemark.functions.text import HOMOGLYPH_CYRILLIC, HOMOGLYPH_LATIN, UNICODE_WHITESPACE

_WS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in UNICODE_WHITESPACE) + "]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _key(expr: str) -> str:
    s = _strip(expr)
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.0+)?') "
            f"THEN TRY_CAST(regexp_extract({s}, '^([+-]?[0-9]+)', 1) AS BIGINT) END")


DEDUP_HOMOGLYPH_NAMES_SQL = f"""
WITH r AS (
  SELECT {_key('customer_id')} AS id,
         {_strip(f"translate(full_name, '{HOMOGLYPH_LATIN}', '{HOMOGLYPH_CYRILLIC}')")} AS name_cleaned
  FROM raw_customers)
SELECT id, CASE WHEN name_cleaned IS NOT NULL
                THEN min(id) OVER (PARTITION BY name_cleaned) END AS new_id, name_cleaned
FROM r WHERE id IS NOT NULL
"""

DUPLICATE_PRODUCT_PAIRS_SQL = f"""
WITH r AS (
  SELECT DISTINCT {_key('product_id')} AS id, product_name, category FROM raw_products)
SELECT DISTINCT a.id AS id1, b.id AS id2, a.category
FROM r a JOIN r b ON a.product_name = b.product_name AND a.category = b.category AND a.id < b.id
WHERE a.id IS NOT NULL AND b.id IS NOT NULL
ORDER BY id1, id2
"""
