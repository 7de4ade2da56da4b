"""Personal data: strict formats against plain regular expressions, loose ones on unseen rows.

All texts, names, numbers and addresses here are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from tidemark.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {"email": lambda: True, "ip": lambda: all(int(x) <= 255 for x in value.split(".")),
            "card": lambda: 16 <= len(digits) <= 19 and luhn(digits),
            "phone": lambda: 8 <= len(digits) <= 15}[kind]()


def strict_spans(text: str) -> list[str]:
    return [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])]


def test_strict_formats_equal_plain_expressions(spark):
    pick = random.Random(3)
    pieces = ["+", "(", ")", " ", "-", ".", "@", "a", "é", "🙂", "b.c", "1", "22", "4111 1111 1111 1111", "10.0.0.1",
              "+1 (383) 555-6083", "x@y.zz", "\n", " at ", " dot "]
    texts = [None, "", *("".join(pick.choices(pieces, k=pick.randint(1, 40))) for _ in range(400)),
             " ".join(f"é{i}@mail.example" for i in range(3000)), "1" * 3000, "+1 " * 2000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in personal_data.find(rows).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = strict_spans(text or "")
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), text
        assert set(want) <= set(filter(None, got[i].spans.split(",")))


def test_loose_formats_are_found_on_unseen_rows(spark):
    pick = random.Random(5)

    def number(digits: int) -> str:
        return str(pick.randrange(10 ** (digits - 1), 10 ** digits))

    def row(i: int) -> tuple[str, str, int]:
        """A text, what to find in it, and which kind of row it is."""
        local = f"({number(3)}) {number(3)}-{number(4)}"
        name = "".join(pick.choices("abcdefgh", k=6))
        made = [f"+1 {local}", f"{name}@mail.org", local, f"{name} at mail dot org",
                number(9), f"{number(4)}-0{number(1)}-1{number(1)}", "look at it. Then"][i % 7]
        said = ("order" if i % 7 in (4, 5) else "please call or write to")
        return f"The mill is open, {said} {made} today.", made, i % 7

    def table(rows):
        return spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "doc_id long, text string")

    seen, unseen = [row(i) for i in range(1400)], [row(i) for i in range(700)]
    for r in personal_data.find(table(unseen), table(seen)).collect():
        text, made, kind = unseen[r.doc_id]
        found = [text[int(s.split(":")[1]):int(s.split(":")[2])] for s in r.spans.split(",") if s]
        if kind == 3:
            assert len(found) == 1 and made in found[0], (text, found)
        else:
            assert found == ([made] if kind < 3 else []), (text, found)


def test_nothing_is_added_without_strict_matches_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "call (383) 555-6083"), (None, "order 123456789")], "doc_id long, text string")
    assert [r.spans for r in personal_data.find(rows).collect()] == ["", ""]
