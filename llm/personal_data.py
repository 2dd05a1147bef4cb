"""Personal data in texts, found by expanding anchors.

One Aho-Corasick automaton finds every place where an item can be: at-signs, plus signs, digits, the ``://`` of web
addresses, and words such as *account* or *IBAN*. Only there does a small parser look at the text around the
anchor, settle where the item starts and ends, and check it. Text without anchors is passed over once.

Kinds of items:

=========  ==========================================================================================
email      ASCII mail address with a dotted domain
ip         four dotted numbers of at most 255
card       12 to 19 digits that pass the Luhn check, single spaces or hyphens between them
phone      international number after a plus sign, 9 to 15 digits
address    web address, or mail address whose name or domain has letters beyond ASCII
account    number after a word that announces one; an IBAN must have the right check digits
=========  ==========================================================================================

Items of one kind never overlap, and those of different kinds may.
"""

from __future__ import annotations

import re

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from courtcast.functions.shipping import ship_by_value

ship_by_value(__name__)

KINDS = ("email", "ip", "card", "phone", "address", "account")
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
#: Words that announce the number of an account or an identity document.
CUES = (
    "account", "acct", "iban", "passport", "social security", "ssn", "tax id", "customer id", "member id",
    "konto", "kontonummer", "reisepass", "compte", "passeport", "cuenta", "pasaporte",
)

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_WIDE_DOMAIN = re.compile(r"[^\W_](?:[\w-]*+)(?:\.[\w-]++)++")
_DIGITS = re.compile(r"[0-9]++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_SPACED = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_AUTHORITY = re.compile(r"(?:[^\s/?#@<>\"']*+@)?(?:[^\W_][\w-]*+(?:\.[\w-]++)*+|\[[0-9A-Fa-f:.]++\])(?::[0-9]{1,5})?")
_REST_OF_URL = re.compile(r"[/?#][^\s<>\"'`{}|\\^]*+")
_NUMBER_AFTER_CUE = re.compile(r"(?i:[ .:#=-]|no\b|nr\b|number|num\b|is\b|n°){0,12}([A-Z]{0,3}[0-9](?:[ -]?[A-Z0-9])*+)(?![^\W_])")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_iban(code: str) -> bool:
    """Whether an IBAN's check digits fit (remainder 1 of a division by 97)."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _left(text: str, at: int, floor: int, fits) -> int:
    """Start of the run of fitting characters that ends before ``at``, not before ``floor``."""
    while at > floor and fits(text[at - 1]):
        at -= 1
    return at


class Finder:
    """Finds the items of one text after another; the automaton is built once in each task."""

    def __init__(self):
        self.automaton = None

    def __getstate__(self) -> dict:
        return {"automaton": None}

    def _anchors(self, text: str):
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for c in "0123456789":
                self.automaton.add_word(c, ("digit", 1))
            self.automaton.add_word("@", ("at", 1))
            self.automaton.add_word("+", ("plus", 1))
            self.automaton.add_word("://", ("scheme", 3))
            for cue in CUES:
                for form in {cue, cue.upper(), cue.capitalize(), cue.title()}:
                    self.automaton.add_word(form, ("cue", len(form)))
            self.automaton.make_automaton()
        return self.automaton.iter(text)

    def __call__(self, text: str) -> list[tuple[str, int, int]]:
        """Items as (kind, start, end) in code points, by start and then by kind as in ``KINDS``."""
        found: list[tuple[str, int, int]] = []
        done = dict.fromkeys(KINDS, 0)  # where the next item of a kind may start

        def add(kind: str, start: int, end: int) -> None:
            found.append((kind, start, end))

        for last, (anchor, length) in self._anchors(text):
            i = last + 1 - length
            if anchor == "digit":
                if i >= done["card"]:
                    end = done["card"] = _SPACED.match(text, i).end()
                    digits = text[i:end].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and passes_luhn(digits):
                        add("card", i, end)
                if i >= done["ip"]:
                    dotted = _DOTTED.match(text, i)
                    end = done["ip"] = (dotted or _DIGITS.match(text, i)).end()
                    if dotted and all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in dotted[0].split("."))):
                        add("ip", i, end)
            elif anchor == "at":
                self._mail(text, i, done, add)
            elif anchor == "plus":
                phone = _PHONE.match(text, i)
                if phone and 9 <= sum(c.isdigit() for c in phone[0]) <= 15:
                    add("phone", i, phone.end())
            elif anchor == "scheme" and i >= done["address"]:
                self._web(text, i, done, add)
            elif anchor == "cue" and i >= done["account"]:
                self._account(text, i, last + 1, done, add)
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))

    @staticmethod
    def _mail(text: str, at: int, done: dict, add) -> None:
        ascii_domain = _DOMAIN.match(text, at + 1)
        start = _left(text, at, done["email"], _LOCAL.__contains__)
        if ascii_domain and start < at:
            done["email"] = ascii_domain.end()
            add("email", start, ascii_domain.end())
        domain = _WIDE_DOMAIN.match(text, at + 1)
        wide_start = _left(text, at, done["address"], lambda c: c in _LOCAL or (c > "\x7f" and c.isalnum()))
        if domain and wide_start < at and not text[wide_start:domain.end()].isascii():
            done["address"] = domain.end()
            add("address", wide_start, domain.end())

    @staticmethod
    def _web(text: str, colon: int, done: dict, add) -> None:
        start = _left(text, colon, done["address"], _SCHEME.__contains__)
        while start < colon and not text[start].isalpha():
            start += 1
        authority = _AUTHORITY.match(text, colon + 3)
        if start == colon or not authority:
            return
        end = authority.end()
        rest = _REST_OF_URL.match(text, end)
        if rest:
            # Punctuation that ends the sentence isn't part of the address.
            end += len(rest[0].rstrip(".,;:!?)]*"))
        done["address"] = end
        add("address", start, end)

    @staticmethod
    def _account(text: str, cue: int, end: int, done: dict, add) -> None:
        if (cue and text[cue - 1].isalnum()) or (end < len(text) and text[end].isalpha()):
            return
        number = _NUMBER_AFTER_CUE.match(text, end)
        if not number:
            return
        code = number[1].replace(" ", "").replace("-", "")
        iban = text[cue:end].lower() == "iban"
        if 15 <= len(code) <= 34 and passes_iban(code) if iban else 6 <= sum(c.isdigit() for c in code) <= 20:
            done["account"] = number.end(1)
            add("account", number.start(1), number.end(1))


def personal_data(text: Column) -> Column:
    """Items of personal data in each text: an array of (kind, start, end), positions in code points.

    The end is exclusive. Items are sorted by start, then by kind in the order of ``KINDS``. A null or empty text has
    none. Whole texts are read in time linear in their length. Repeated rows get equal results.
    """
    finder = Finder()

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in finder(t or "")] for t in texts])

    return find(text)


def listed(spans: Column) -> Column:
    """Items as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column) -> Column:
    """Each text with its items, or runs of overlapping items, replaced by the kind of the first one in angle brackets.

    A null text stays null.
    """
    finder = Finder()

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: without_items(t, finder(t)), na_action="ignore")

    return mask(text)


def without_items(text: str, items: list[tuple[str, int, int]]) -> str:
    """``text`` with the kinds of its items in their place."""
    out, at = [], 0
    for kind, start, end in items:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])
