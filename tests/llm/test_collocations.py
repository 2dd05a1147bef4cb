"""Collocations against a plain search through small made-up texts."""

import random
import re
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from llm import collocations as module
from llm.collocations import collocations


def plain_search(rows, min_count, max_words):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for i in range(len(words)) for k in range(1, max_words + 1) if i + k <= len(words))
    found = {p: a for p, a in counts.items() if a >= min_count and len(p) > 2}
    out = set()
    for (lang, *words), a in found.items():
        if any(b >= a and q[0] == lang and len(q) > len(words) + 1 and any(list(q[i : i + len(words)]) == words for i in range(1, len(q))) for q, b in found.items()):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((Fraction(1000 * a * totals[lang], left * right).__floor__(), k, left, right))
        score, _, left, right = min(cuts)
        out.add((lang, " ".join(words), a, left, right, totals[lang], score))
    return out


def test_equals_a_plain_search(spark, monkeypatch):
    r = random.Random(3)
    rows = []
    for _ in range(300):
        text = "".join(r.choice(["a", "B", "b", "É", "the", "new york", "New York city", "x\ty"]) + r.choice([" "] * 9 + [". ", "\r\n", "  ", ",", "\x0b"]) for _ in range(r.randint(0, 60)))
        rows.append((r.choice(["en", "en", "en", "de", None]), text))
    rows += [("en", None), ("en", ""), (None, "."), ("fr", "solo"), ("en", "a b a b a b " * 2_000), ("de", " \t ")] + [("de", "same row again")] * 8
    texts = spark.createDataFrame(rows, "lang string, text string").repartition(3).withColumns({c: F.lit(0) for c in ("n", "phrase", "block", "a")})
    for block_words in (module.BLOCK_WORDS, 500):
        monkeypatch.setattr(module, "BLOCK_WORDS", block_words)
        found = [tuple(x) for x in collocations(texts, min_count=6).select("lang", "phrase", "a", "l", "r", "n", "score").collect()]
        assert len(found) == len(set(found)) > 50
        assert set(found) == plain_search(rows, 6, 5)


def test_large_frequent_tables_are_joined_without_a_broadcast(spark, monkeypatch):
    rows = [("en", "one two three. two three four")] * 7
    monkeypatch.setattr("llm.tables.BROADCAST_BYTES", -1)
    found = collocations(spark.createDataFrame(rows, "lang string, text string"), min_count=5)
    assert {r.phrase: r.a for r in found.collect()} == {"one two three": 7, "two three": 14, "two three four": 7}


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
