"""Column expressions used by the cleaners and reports."""

from tidemark.functions.parse import (
    MISSING_VALUE_TOKENS,
    line_amount,
    month_start,
    null_tokens,
    parse_bool,
    parse_key,
    parse_money,
    parse_number_exact,
    parse_timestamp,
    parse_whole,
    round_cents,
    round_half_even,
    row_snapshot,
    year_month,
)
from tidemark.functions.text import (
    clean_full_name,
    fill_default,
    fold_homoglyphs,
    normalize_email,
    normalize_phone,
    strip_honorific,
    strip_text,
    title_case,
)

__all__ = [
    "MISSING_VALUE_TOKENS", "clean_full_name", "fill_default", "fold_homoglyphs",
    "line_amount", "month_start", "normalize_email", "normalize_phone", "null_tokens",
    "parse_bool", "parse_key", "parse_money", "parse_number_exact", "parse_timestamp",
    "parse_whole", "round_cents", "round_half_even", "row_snapshot", "strip_honorific",
    "strip_text", "title_case", "year_month",
]
