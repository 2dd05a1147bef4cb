"""Benchmark items that occur inside training documents.

A test item is short and a document may be very long, so their overall similarity says
little. What counts is containment: the share of the item's distinct word shingles that
the document holds. The search groups the items by size. For each size class it cuts
documents into overlapping windows twice as long as the class, so that a copied item fills a
good part of some window and MinHash finds it. Every document that shares a minimum with
an item is verified by counting shingles exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.shipping import ship_by_value
from llm.tables import written

ship_by_value(__name__)

WORD = re.compile(r"\w+")
#: A copied item fills a fifth of a window or more. Then all of so many minima miss it once in 700,000 times.
HASHES = 64
MULTIPLIERS = np.random.default_rng(1).integers(1 << 63, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SMALLEST_CLASS = 4
CACHE_WORDS = 100_000
#: Blocks whose minima are taken at once, and the size of the table that rules out most of them.
AT_ONCE = 64
TABLE = 1 << 20
#: Items are searched in blocks of about so many bytes of shingle hashes, one pass over the documents for each block.
BLOCK_BYTES = 16 << 20


class WordHashes(dict):
    """64-bit hashes of words, computed once each."""

    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return value


def shingles(text: str | None, size: int, known: WordHashes) -> np.ndarray:
    """Hashes of the word shingles of a text, in order. Fewer words than ``size`` make one shingle; none make none."""
    words = WORD.findall((text or "").lower())
    if not words:
        return np.array([], np.uint64)
    if len(known) > CACHE_WORDS:
        known.clear()
    h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    k = min(size, len(h))
    out = np.zeros(len(h) - k + 1, np.uint64)
    for i in range(k):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[i : len(h) - k + 1 + i]
    return out ^ (out >> np.uint64(31))


def _halved(minima: np.ndarray) -> np.ndarray:
    """Minima of neighbouring pairs of columns; a last odd column stays as it is."""
    even = minima.shape[1] & ~1
    paired = np.minimum(minima[:, 0:even:2], minima[:, 1:even:2])
    return paired if even == minima.shape[1] else np.concatenate([paired, minima[:, even:]], axis=1)


def _minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """A row for each hash function, a column for each block of ``width`` shingles (a power of two)."""
    out = []
    for at in range(0, len(hashes), AT_ONCE * width):
        part = hashes[None, at : at + AT_ONCE * width] * MULTIPLIERS[:, None]
        for _ in range(width.bit_length() - 1):
            part = _halved(part)
        out.append(part)
    return out[0] if len(out) == 1 else np.concatenate(out, axis=1)


class ItemIndex:
    """Minima and shingles of a block of items, by size class."""

    def __init__(self, items: list[np.ndarray]):
        self.items = items
        sizes = np.array([max(SMALLEST_CLASS, 1 << (len(x) - 1).bit_length()) for x in items])
        self.classes = []
        for width in sorted(set(sizes.tolist())):
            own = np.flatnonzero(sizes == width)
            minima = np.concatenate([(items[i][None, :] * MULTIPLIERS[:, None]).min(axis=1) for i in own])
            order = np.argsort(minima, kind="stable")
            table = np.zeros(TABLE, bool)
            table[(minima >> np.uint64(8)) % np.uint64(TABLE)] = True
            self.classes.append((width, minima[order], np.repeat(own, HASHES)[order], table))

    def candidates(self, document: np.ndarray) -> set[int]:
        """Items that share a minimum with some window of the document."""
        found: set[int] = set()
        blocks, width = None, 0
        for size, minima, owners, table in self.classes:
            blocks = _minima(document, size) if blocks is None else blocks
            while width and width < size:  # wider blocks are made of the narrower ones
                blocks, width = _halved(blocks), 2 * width
            width = size
            windows = np.minimum(blocks[:, :-1], blocks[:, 1:]) if blocks.shape[1] > 1 else blocks
            windows = windows[table[(windows >> np.uint64(8)) % np.uint64(TABLE)]]
            at = np.minimum(np.searchsorted(minima, windows), len(minima) - 1)
            hit = np.unique(windows[minima[at] == windows])
            for low, high in zip(np.searchsorted(minima, hit), np.searchsorted(minima, hit, "right")):
                found.update(owners[low:high].tolist())
        return found

    def contained(self, document: np.ndarray, least: float) -> list[tuple[int, float]]:
        """Items of which the document holds a share of ``least`` or more, with that share."""
        if not len(document):
            return []
        found = self.candidates(document)
        if not found:
            return []
        held, out = np.unique(document), []
        for i in sorted(found):
            share = float(np.isin(self.items[i], held).mean())
            if share >= least:
                out.append((i, share))
        return out


def _item_blocks(items: DataFrame, size: int) -> Iterator[list]:
    """Items with equal shingles as one row each, in blocks of bounded size."""

    @F.pandas_udf("binary")
    def describe(texts: pd.Series) -> pd.Series:
        known = WordHashes()
        return pd.Series([np.unique(shingles(t, size, known)).tobytes() for t in texts], dtype=object)

    rows = items.select("item_id", describe("text").alias("shingles")).where("length(shingles) > 0")
    rows = written(rows.groupBy("shingles").agg(F.min("item_id").alias("item_id"), F.count("*").alias("n_items")), "leak-items")
    total = rows.agg(F.sum(F.length("shingles"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    for b in range(blocks):
        yield rows.where(F.pmod(F.xxhash64("shingles"), F.lit(blocks)) == b).orderBy("item_id", "shingles").collect()


def find_leaks(documents: DataFrame, items: DataFrame, words_per_shingle: int = 5, least: float = 0.8) -> DataFrame:
    """Pairs of documents (doc_id, text) and the items (item_id, text) that they contain.

    Returns doc_id, item_id, n_items and containment (``least`` to 1). Items with the same shingles
    are reported once, under the smallest id, with their number. Case and punctuation are
    ignored. Items and documents without words are in no pair. An item shorter than a shingle is
    found only in a document of exactly the same words.
    """
    out = None
    for block in _item_blocks(items, words_per_shingle):
        if not block:
            continue
        index = ItemIndex([np.frombuffer(r.shingles, np.uint64) for r in block])

        @F.pandas_udf("array<struct<item int, containment double>>")
        def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = WordHashes()
            for texts in batches:
                found = [index.contained(shingles(t, words_per_shingle, known), least) for t in texts]
                yield pd.Series([[{"item": i, "containment": c} for i, c in f] for f in found], dtype=object)

        names = documents.sparkSession.createDataFrame(
            [(i, r.item_id, r.n_items) for i, r in enumerate(block)],
            f"item int, item_id {items.schema['item_id'].dataType.simpleString()}, n_items bigint",
        )
        pairs = documents.select("doc_id", F.explode(search("text")).alias("leak")).select("doc_id", "leak.*")
        pairs = pairs.join(F.broadcast(names), "item").select("doc_id", "item_id", "n_items", "containment")
        out = pairs if out is None else out.union(pairs)
    if out is None:
        none = F.lit(None).cast(items.schema["item_id"].dataType)
        out = documents.where("false").select("doc_id", none.alias("item_id"), F.lit(0).cast("bigint").alias("n_items"), F.lit(0.0).alias("containment"))
    return out
