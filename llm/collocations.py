"""Phrases whose words occur together more often than by chance.

The occurrences of all phrases of one length form a relation of phrase and position, sorted and written to storage.
Relations of longer phrases grow from it, one word at a time:

1. Occurrences are counted by phrase, and the frequent phrases are written.
2. A semi-join keeps the occurrences of frequent phrases. No rare phrase is part of a frequent one.
3. Merging the relation with itself at neighbouring positions gives the occurrences of phrases one word longer.

Texts are dealt to blocks of about ``BLOCK_WORDS`` words of one language. A phrase has one row in a block, with all its
positions there, so joins and counts handle rows, not single occurrences. Pieces of text are a position apart, so no
phrase reaches from one into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.shipping import ship_by_value
from llm.tables import join_side, written

ship_by_value(__name__)

BLOCK_WORDS = 1 << 20
#: Bytes that a frequent phrase takes in a broadcast.
PHRASE_BYTES = 120
NO_LANGUAGE = "und"
OCCURRENCES = "block bigint, lang string, phrase string, n bigint, gaps array<int>"
COLUMNS = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64()), ("gaps", pa.list_(pa.int32()))])
#: A-Z to lower case, tabs to spaces, and everything that ends a piece to a line feed.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


def _relation(block: int, lang: str, phrases: pa.Array, group: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Rows of a block: each phrase with its ascending positions ``at``, stored as gaps. ``group`` holds phrase numbers."""
    order = np.argsort(group, kind="stable")
    group, at = group[order], at[order]
    first = np.flatnonzero(np.diff(group, prepend=-1))
    gaps = np.diff(at, prepend=0)
    gaps[first] = at[first]
    ends = np.append(first, len(at)).astype(np.int32)
    rows = len(first)
    values = [
        pa.array(np.full(rows, block)), pa.array([lang] * rows, pa.string()), phrases.take(pa.array(group[first])),
        pa.array(np.diff(ends).astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(gaps.astype(np.int32))),
    ]
    return pa.RecordBatch.from_arrays(values, schema=COLUMNS)


def _positions(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row number and position of every occurrence."""
    lists = rows["gaps"].combine_chunks()
    n = rows["n"].to_numpy()
    total = np.cumsum(lists.flatten().to_numpy().astype(np.int64))
    before = np.concatenate([[0], total])[np.cumsum(n) - n]
    return np.repeat(np.arange(len(n)), n), total - np.repeat(before, n)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of single words in the texts of (lang, text)."""
    block = TaskContext.get().partitionId() << 36
    held: dict[str, list[bytes]] = {}
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal block, size
        for lang, words in held.items():
            coded = pa.array(words, pa.binary()).dictionary_encode()
            group, known = coded.indices.to_numpy(), coded.dictionary
            ends, blank = known.index(b"\n").as_py(), known.index(b"").as_py()
            group = group[group != blank]
            at = np.flatnonzero(group != ends)
            if len(at):
                yield _relation(block, lang, known.cast(pa.string()), group[at], at)
            block += 1
        held.clear()
        size = 0

    for b in batches:
        for lang, text in zip(b.column(0).to_pylist(), b.column(1).cast(pa.binary()).to_pylist()):
            words = (text.translate(PLAIN) + b"\n").replace(b"\n", b" \n ").split(b" ")
            held.setdefault(lang, []).extend(words)
            size += len(words)
            if size >= BLOCK_WORDS:
                yield from flush()
    yield from flush()


def _longer(rows: pa.Table) -> pa.Table:
    """Occurrences of phrases one word longer, from all rows of a block."""
    row, at = _positions(rows)
    starts = np.full(at.max() + 2, -1)
    starts[at] = row
    at = np.flatnonzero((starts[:-1] >= 0) & (starts[1:] >= 0))
    pairs, group = np.unique(starts[at] * rows.num_rows + starts[at + 1], return_inverse=True)
    phrases = rows["phrase"].to_pylist()
    last = [p.rsplit(" ", 1)[-1] for p in phrases]
    joined = pa.array([f"{phrases[a]} {last[b]}" for a, b in zip(*map(np.ndarray.tolist, np.divmod(pairs, rows.num_rows)))], pa.string())
    return pa.Table.from_batches([_relation(rows["block"][0].as_py(), rows["lang"][0].as_py(), joined, group, at)], COLUMNS)


def _frequent(occurrences: DataFrame, min_count: int, words: int) -> DataFrame:
    counted = occurrences.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)
    return written(counted.withColumn("words", F.lit(words)), "collocations-frequent")


def _scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Every phrase of two words or more with its lowest-scoring cut."""
    split = F.split("phrase", " ")
    head = lambda k: F.array_join(F.slice(split, F.lit(1), k), " ")
    tail = lambda k: F.array_join(F.slice(split, k + 1, F.col("words")), " ")
    cuts = phrases.where("words > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "words", "a", "k", head(F.col("k")).alias("head"), tail(F.col("k")).alias("tail"))
    side = lambda part, n: phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(n))
    cuts = cuts.join(side("head", "l"), ["lang", "head"]).join(side("tail", "r"), ["lang", "tail"]).join(totals, "lang")
    # 38 digits hold the products of any counts below 10^15 * 10^19.
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = cuts.withColumns({"over": F.lit(1000).cast("decimal(4,0)") * whole("a") * whole("n"), "under": whole("l") * whole("r")})
    return cuts.groupBy("lang", "phrase", "words", "a", "n").agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut"))


def collocations(texts: DataFrame, min_count: int = 100, max_words: int = 5) -> DataFrame:
    """Phrases of 2 to ``max_words`` words that occur ``min_count`` times or more in the texts of (lang, text).

    Returns lang, phrase, a, l, r, n and score. ``n`` counts the language's words and ``a`` the phrase. The score is
    ``floor(1000 a n / (l r))`` for the phrase's lowest-scoring cut into two parts, which occur ``l`` and ``r`` times;
    of equal scores the first cut counts. A phrase that occurs only inside one that is longer by a word is left out,
    unless the longer one has more than ``max_words`` words.

    A-Z count as a-z. Punctuation and line ends separate pieces, and phrases don't cross them. Texts without a language
    have the language ``und``; null and empty texts have no words. Repeated rows count each time. No text gives no
    rows. Other columns are ignored. A text of any length is kept whole in one block.
    """
    texts = texts.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").where("text <> ''")
    found = written(texts.mapInArrow(_words, OCCURRENCES), "collocations-words")
    totals = found.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = phrases = _frequent(found, min_count, 1)
    for words in range(2, max_words + 1):
        known = join_side(frequent.select("lang", "phrase"), PHRASE_BYTES)
        longer = found.join(known, ["lang", "phrase"], "left_semi").groupBy("block").applyInArrow(_longer, OCCURRENCES)
        found = written(longer, "collocations-occurrences")
        frequent = _frequent(found, min_count, words)
        phrases = phrases.union(frequent)
    scored = _scored(phrases, totals)
    parts = [F.expr("substring(phrase, 1, length(phrase) - length(substring_index(phrase, ' ', -1)) - 1)"), F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)")]
    inside = phrases.where("words > 2").select("lang", "a", F.explode(F.array(*parts)).alias("phrase")).distinct()
    return scored.join(inside, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
