"""Column functions against plain-Python statements of the same rules.

Names, phone numbers and e-mail addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.functions import (
    clean_full_name,
    fill_default,
    fold_homoglyphs,
    line_amount,
    normalize_email,
    normalize_phone,
    parse_bool,
    parse_key,
    parse_money,
    parse_timestamp,
    parse_whole,
    strip_text,
    title_case,
)


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn("v")).collect()]


WHITESPACE = [chr(i) for i in range(0x3001) if chr(i).isspace()]
text = st.text(alphabet=st.sampled_from(WHITESPACE + list("abcЯя-' .\t") + [" ", " "]),
               max_size=12)


@settings(max_examples=30, deadline=None)
@given(st.lists(text, min_size=1, max_size=20))
def test_strip_text_matches_python_strip(spark, values):
    assert _apply(spark, strip_text, values) == [v.strip() for v in values]


def _python_title(s):
    return regex.sub(r"\p{L}+", lambda m: m.group(0)[:1].upper() + m.group(0)[1:].lower(), s)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("abcXYZабвГДЕ-' .1_")), max_size=15),
                min_size=1, max_size=20))
def test_title_case_capitalises_every_letter_run(spark, values):
    assert _apply(spark, title_case, values) == [_python_title(v) for v in values]


def test_names(spark):
    cases = {
        "Г-ЖА ольга-нина ли": "Ольга-Нина Ли",
        "ms. kim o'hara": "Kim O'Hara",
        "mr.lee": "Mr.Lee",
        "  проф.\tанна   ": "Анна",
        "MRS. ANN": "Ann",
        None: None,
    }
    got = _apply(spark, clean_full_name, list(cases))
    assert got == list(cases.values())


def test_phones(spark):
    cases = {
        "8 (900) 000-11-22": "+79000001122",
        "9000001122": "+79000001122",
        "+7 900 000 11 22": "+79000001122",
        "79000001122": "+779000001122",
        "+7(900)0001122": "+79000001122",
        "UNKNOWN": None,
        "  ": None,
        " UNKNOWN ": None,
        None: None,
    }
    assert _apply(spark, normalize_phone, list(cases)) == list(cases.values())


def test_email_and_default(spark):
    assert _apply(spark, normalize_email, ["  A@Example.COM\t", None]) == ["a@example.com", None]
    assert _apply(spark, fill_default, [None, "", " ", "card"]) == ["unknown", "unknown", " ", "card"]


def test_homoglyphs_fold_latin_lookalikes_only(spark):
    latin = "aeopcxynkmAEOPCXTHBMK"
    cyrillic = "аеорсхункмАЕОРСХТНВМК"
    assert _apply(spark, fold_homoglyphs, [latin, "NYthH", None]) == [cyrillic, "NYthН", None]


def test_keys(spark):
    cases = {"123": 123, " 123 ": 123, "123.0": 123, "123.00": 123, "123.5": None, "12a": None,
             "": None, None: None, "-5": -5, "99999999999999999999": None, "1e3": None}
    assert _apply(spark, parse_key, list(cases)) == list(cases.values())


def test_money_and_whole_numbers(spark):
    cases = {"1234.50": Decimal("1234.50"), "1234,50": None, "1e3": Decimal("1000.00"),
             "NaN": None, "n/a": None, "-": None, "": None, " 7.005 ": Decimal("7.01"),
             "-2.345": Decimal("-2.35"), "9999999999.99": Decimal("9999999999.99"), None: None}
    assert _apply(spark, parse_money, list(cases)) == list(cases.values())
    wholes = {"3": 3, "1.5": None, "two": None, "-1": -1, "2.0": 2, None: None}
    assert _apply(spark, parse_whole, list(wholes)) == list(wholes.values())


def test_booleans(spark):
    cases = {"True": True, " yes": True, "1": True, "ON": True, "False": False, "0": False,
             "n": False, "": None, "maybe": None, None: None}
    assert _apply(spark, parse_bool, list(cases)) == list(cases.values())


def test_timestamps(spark):
    cases = {
        "2023-01-05 10:00:00": dt.datetime(2023, 1, 5, 10, 0),
        "2023-01-05T10:00:09": dt.datetime(2023, 1, 5, 10, 0, 9),
        "2023-1-5": dt.datetime(2023, 1, 5),
        "3.2.2021": dt.datetime(2021, 2, 3),
        "14.04.2021 18:39": dt.datetime(2021, 4, 14, 18, 39),
        "1/29/2019": dt.datetime(2019, 1, 29),
        "2023/8/26": dt.datetime(2023, 8, 26),
        "32.13.2024": None,
        "2021-02-30": None,
        "2024-13-01 10:00:00": None,
        "13/45/2025": None,
        "broken-date": None,
        "": None,
        None: None,
    }
    assert _apply(spark, parse_timestamp, list(cases)) == list(cases.values())


def test_timestamps_do_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = _apply(spark, parse_timestamp, ["2023-03-12 02:30:00", "12.03.2023 02:30"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2023, 3, 12, 2, 30)] * 2


def test_number_pattern_rejects_double_only_forms(spark):
    assert _apply(spark, parse_money, ["1d", "Infinity", "0x10", "1 200.00"]) == [None] * 4
    assert re.fullmatch(r"\d+", "123")


_DIGITS = st.text("0123456789", min_size=1, max_size=8)
_FACTORS = st.builds(lambda sign, whole, rest: f"{sign}{whole}.{rest}", st.sampled_from(["", "-"]), _DIGITS,
                     st.text("0123459", max_size=18))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(_FACTORS, _FACTORS), min_size=20, max_size=40))
def test_line_amounts_are_rounded_once(spark, pairs):
    pairs = pairs + [("3", "0.3349999999999"), ("3", "0.335"), ("-1", "0.005"), ("2", "x"), (None, "1")]
    df = spark.createDataFrame(pairs, "q string, p string").select(line_amount("q", "p").alias("a"))

    def exact(q, p):
        with localcontext(prec=60):
            return (Decimal(q) * Decimal(p)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    assert [r.a for r in df.collect()] == [exact(*pair) for pair in pairs[:-2]] + [None, None]


def test_timestamps_followed_by_a_line_break_are_rejected(spark):
    good = ["2021-01-05", "05.01.2021", "1/5/2021", "2021/1/5", "2021-01-05 10:00"]
    assert None not in _apply(spark, parse_timestamp, good)
    assert _apply(spark, parse_timestamp, [text + "\n" for text in good]) == [None] * 5


def test_usual_spellings_give_the_values_of_the_general_rules(spark):
    """A leading space takes the text through the general rules, which strip it."""
    for parse, texts in ((parse_key, ["0", "007", "9" * 18]), (parse_whole, ["0", "12", "9" * 18]),
                         (parse_money, ["0", "12.5", "99999999.99", "00.10"])):
        assert _apply(spark, parse, texts) == _apply(spark, parse, [" " + t for t in texts])
    pairs = [("3", "19.99"), ("9999999", "99999999.99"), ("0", "5"), ("12", "0.5")]
    rows = spark.createDataFrame(pairs, "q string, p string").selectExpr("q", "p", "' ' || q AS q2")
    assert all(r.a == r.b for r in rows.select(line_amount("q", "p").alias("a"), line_amount("q2", "p").alias("b")).collect())


def test_amounts_do_not_make_the_code_for_all_rows_too_long(spark, capsys):
    spark.range(1).selectExpr("cast(id AS string) AS q").select(line_amount("q", "q")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM leaves methods of more than 8000 bytes uncompiled.
    assert sizes and max(sizes) < 8000
