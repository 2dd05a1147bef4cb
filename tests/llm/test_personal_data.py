"""Personal data: the plain kinds against regular expressions, and hand-checked items. All items are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from llm.personal_data import Finder, masked, passes_luhn, personal_data

EXPRESSIONS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fits(kind, item):
    digits = re.sub("[^0-9]", "", item)
    if kind == "ip":
        return all(int(part) <= 255 for part in item.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def by_expressions(text):
    found = [(kind, m.start(), m.end()) for kind, e in EXPRESSIONS.items() for m in re.finditer(e, text) if fits(kind, m[0])]
    return sorted(found, key=lambda s: (s[1], list(EXPRESSIONS).index(s[0])))


def test_plain_kinds_equal_regular_expressions():
    r, find = random.Random(5), Finder()
    for _ in range(30_000):
        text = "".join(r.choice("0123456789" * 2 + "..@@++--  ()ab_%é") for _ in range(r.randint(0, 40)))
        assert [s for s in find(text) if s[0] in EXPRESSIONS] == by_expressions(text)


@pytest.mark.parametrize("number, right", [("4111111111111111", True), ("4111111111111112", False), ("0", True), ("79927398713", True)])
def test_check_digit(number, right):
    assert passes_luhn(number) == right


@pytest.mark.parametrize(
    "text, expected",
    [
        ("see https://ann:pw@example.com/a?b=1).", [("address", "https://ann:pw@example.com/a?b=1"), ("email", "pw@example.com")]),
        ("IBAN: GB82 WEST 1234 5698 7654 32.", [("account", "GB82 WEST 1234 5698 7654 32")]),
        ("IBAN: GB82 WEST 1234 5698 7654 33.", []),
        ("Account no. 12345678 is closed, accounting 12345678 isn't one", [("account", "12345678")]),
        ("jürgen@exämple.de", [("address", "jürgen@exämple.de")]),
        ("jürgen@example.de", [("address", "jürgen@example.de"), ("email", "rgen@example.de")]),
        ("://, a:// and 1://x", []),
    ],
)
def test_items_beyond_the_plain_kinds(text, expected):
    assert [(kind, text[start:end]) for kind, start, end in Finder()(text)] == expected


def test_long_texts_take_linear_time():
    find = Finder()
    for unit in ("a@", "1.", "1 ", "+1(", "://", "x://", "account 1", "a", "é@é."):
        find(unit * 300_000)


def test_odd_rows(spark, documents, no_documents):
    extra = spark.createDataFrame([(20, "a@b.c and 1.2.3.4, a@b.c"), (20, "a@b.c and 1.2.3.4, a@b.c")], "doc_id bigint, text string")
    rows = documents.select("doc_id", "text").union(extra).select("*", personal_data(F.col("text")).alias("found"), masked(F.col("text")).alias("masked")).collect()
    assert len(rows) == documents.count() + 2
    for r in rows:
        assert [(s.kind, s.start, s.end) for s in r.found if s.kind in EXPRESSIONS] == by_expressions(r.text or "")
        assert r.masked == ("<email> and <ip>, <email>" if r.doc_id == 20 else r.text)
    assert no_documents.select(personal_data(F.col("text"))).count() == 0
