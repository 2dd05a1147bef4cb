"""Texts and column names for the tests, all made up."""

from __future__ import annotations

import random

#: Columns whose names the operators also use for their own work.
CLASHING = ("key", "row_key", "gone", "line", "fingerprint", "component", "id", "slot", "place", "ids", "n_removed", "text_length")


def prose(seed: int, words: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghijklmnop") for _ in range(r.randint(2, 8))) for _ in range(words)]


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Documents with nulls, empty, blank and very long texts, exact and near copies, and repeated rows and ids."""
    base = prose(1, 300)
    near = base[:150] + ["changed"] + base[151:]
    return [
        (1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base)), (4, None), (5, ""), (6, " \t\n "), (7, "one"), (8, "one two"),
        (9, " ".join(prose(2, 20_000))), (10, "É".join(base[:50])), (10, "the same id again"), (11, " ".join(base)), (11, " ".join(base)), (None, "no id"), (None, None),
        (12, "same line here again now\nsecond line of the text\n\nsame line here again now\nsame line here once now"), (13, "x" * 5_000),
        (14, " ".join(prose(3, 40) + base[20:200] + prose(4, 40))),
    ]
