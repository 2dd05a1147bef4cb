"""Removal of long passages that occur more than once in a corpus.

A passage is repeated if some string of ``length`` bytes starts at more than one place, in one
document or in two. Such strings are found with suffix arrays, cut into shards:

* Every start is put under an anchor, the gram with the lowest hash among those in its
  ``length`` bytes. Equal strings have equal anchors, so they meet in one shard. Neighbouring
  starts mostly share an anchor and travel as one segment.
* Segments that are equal as a whole need no search. They are counted, and one of each kind
  stands for the others.
* In a shard the starts of the remaining segments are sorted by their text. The previous and the
  next start in that order which lie earlier in the corpus hold the longest earlier match. If
  neither shares ``length`` bytes, there is none.

An anchor with very many different segments is cut into chunks that meet pairwise, so shards stay
bounded and no match is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.shipping import ship_by_value
from llm.tables import join_side, written

ship_by_value(__name__)

#: Longest gram that can be an anchor; a power of two. Shorter passages use shorter grams.
GRAM = 128
CHUNK_SEGMENTS = 2_048
SHARD_SEGMENTS = 4_096
BYTES_AT_ONCE = 1 << 22
#: Text whose starts are sorted at once. A cell stays whole, so its size adds to this.
SORTED_AT_ONCE = 1 << 20


def _anchored(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, last start and anchor hash of each segment of a text of ``length`` bytes or more."""
    gram = min(GRAM, 1 << (max(1, length // 2).bit_length() - 1))
    h, step, power = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while step < gram:
        h = h[:-step] * np.uint64(power) + h[step:]
        step, power = 2 * step, power * power % (1 << 64)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    low, at, width, window = h, np.arange(len(h)), 1, length - gram + 1
    while width < window:  # lowest gram of ever wider windows, the first of equal ones
        step = min(width, window - width)
        later = low[step:] < low[:-step]
        low, at = np.where(later, low[step:], low[:-step]), np.where(later, at[step:], at[:-step])
        width += step
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return first, np.r_[first[1:], len(at)] - 1, low[first]


def segments(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segments of a text: anchor hash, hash of the whole segment, first and last start."""
    found = []
    for at in range(0, len(text) - length + 1, BYTES_AT_ONCE):
        first, last, key = _anchored(np.frombuffer(text[at : at + BYTES_AT_ONCE + length - 1], np.uint8), length)
        found.append((key, first + at, last + at))
    if not found:
        return (np.array([], np.int64),) * 4
    key, first, last = (np.concatenate(x) for x in zip(*found))
    kind = b"".join([xxhash.xxh64_digest(text[a : b + length]) for a, b in zip(first.tolist(), last.tolist())])
    return key.view(np.int64), np.frombuffer(kind, ">i8").astype(np.int64), first, last


def _dense(values: np.ndarray) -> np.ndarray:
    """Ranks from 1, equal for equal values."""
    order = np.argsort(values)
    ordered, out = values[order], np.empty(len(values), np.uint64)
    out[order] = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]])
    return out


def prefix_ranks(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Ranks that sort ``starts`` by the ``length`` bytes that follow each; equal for equal bytes.

    Ranks by 1, 2, 4 ... bytes are made from pairs of shorter ones. The first eight bytes are compared as one number.
    """
    known = min(8, 1 << (length.bit_length() - 1))
    padded, rank = np.append(text, np.zeros(known, np.uint8)), np.zeros(len(text), np.uint64)
    for k in range(known):
        rank = (rank << np.uint64(8)) | padded[k : k + len(text)]
    rank, base = _dense(rank), np.uint64(len(text) + 1)
    while 2 * known <= length:
        rank = _dense(rank * base + np.append(rank[known:], np.zeros(min(known, len(rank)), np.uint64)))
        known *= 2
    return _dense(rank[starts] * base + rank[starts + length - known])


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller (or equal) value before each one; -1 if there is none."""
    before, bounded = np.arange(-1, len(values) - 1), np.append(values, np.iinfo(np.int64).min)
    todo = np.arange(len(values))
    while len(todo):
        at = before[todo]
        higher = bounded[at] > values[todo]
        todo = todo[higher]
        before[todo] = before[at[higher]]
    return before


def repeated_starts(parts: pd.DataFrame, length: int, keep_first: bool) -> pd.DataFrame:
    """Starts whose ``length`` bytes also start in another segment of the same cell.

    ``parts`` has a row for each segment: cell, key, kind, text and its place in the corpus (doc, row_key, first).
    With ``keep_first`` only starts with an earlier match count. Returns ranges of starts, counted from each segment's first.
    """
    parts = parts.sort_values(["doc", "row_key", "first"], ignore_index=True)
    text = np.frombuffer(b"".join(parts["text"]), np.uint8)
    sizes = parts["text"].str.len().to_numpy()
    begin, runs = np.cumsum(sizes) - sizes, sizes - length + 1
    part = np.repeat(np.arange(len(parts)), runs)
    offset = np.arange(len(part)) - np.repeat(np.cumsum(runs) - runs, runs)
    place = begin[part] + offset  # segments are in corpus order, so a lower place is an earlier one
    cell = np.unique(parts["cell"], return_inverse=True)[1].astype(np.int64)[part]
    rank = prefix_ranks(text, place, length).astype(np.int64)
    order = np.lexsort((rank, cell))
    cell, rank, where = cell[order], rank[order], place[order]
    matched = np.zeros(len(order), bool)
    for sign in (1,) if keep_first else (1, -1):
        for way in (slice(None), slice(None, None, -1)):
            found = nearest_smaller(sign * where[way])
            same = (found >= 0) & (cell[way][found] == cell[way]) & (rank[way][found] == rank[way])
            matched[way] |= same
    hit = np.sort(order[matched])
    new = np.r_[True, (np.diff(hit) != 1) | (np.diff(part[hit]) != 0)][: len(hit)]
    low, high = hit[new], hit[np.r_[new[1:], True][: len(hit)]]
    return pd.DataFrame({"key": parts["key"].to_numpy()[part[low]], "kind": parts["kind"].to_numpy()[part[low]], "low": offset[low], "high": offset[high]})


def _crowded_cells(kinds: DataFrame) -> DataFrame:
    """Give each segment kind its cells: its anchor, or pairs of chunks of an anchor with very many kinds."""
    crowded = kinds.groupBy("key").count().where(F.col("count") > CHUNK_SEGMENTS)
    crowded = crowded.select("key", F.ceil(F.col("count") / CHUNK_SEGMENTS).cast("int").alias("chunks"))
    crowded = join_side(written(crowded, "repeats-crowded"), 24)
    mine = F.pmod(F.xxhash64("kind"), "chunks").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.xxhash64("key", F.least(mine, other), F.greatest(mine, other)))
    cells = F.when(F.col("chunks").isNull(), F.array("key")).otherwise(pairs)
    return kinds.join(crowded, "key", "left").withColumn("cell", F.explode(cells)).drop("chunks")


def _matches(documents: DataFrame, kinds: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated starts (key, kind, low, high) within segments that differ from others under their anchor."""
    own = kinds.groupBy("place.row_key").agg(F.collect_list(F.struct("key", "kind", "place", "last")).alias("wanted"))
    own = written(own, "repeats-wanted")
    cut = lambda w: F.struct(
        w["key"].alias("key"), w["kind"].alias("kind"), w["place"].alias("place"),
        F.substring(F.col("bytes"), w["place"]["first"] + 1, w["last"] - w["place"]["first"] + length).alias("text"),
    )
    texts = documents.join(own, "row_key").dropDuplicates(["row_key"]).select(F.explode(F.transform("wanted", cut)).alias("s")).select("s.*")
    texts = texts.select("key", "kind", F.coalesce("place.doc_id", F.lit(-(1 << 63))).alias("doc"), "place.row_key", "place.first", "text")
    texts = _crowded_cells(written(texts, "repeats-texts"))
    shards = max(1, -(-texts.count() // SHARD_SEGMENTS))

    def search(parts: pd.DataFrame) -> pd.DataFrame:
        size = parts["text"].str.len().groupby(parts["cell"]).sum()
        batch = parts["cell"].map(size.cumsum() // SORTED_AT_ONCE)
        return pd.concat([repeated_starts(b, length, keep_first) for _, b in parts.groupby(batch)])

    shard = F.pmod(F.xxhash64("cell"), F.lit(shards)).alias("shard")
    return texts.withColumn("shard", shard).groupBy("shard").applyInPandas(search, "key bigint, kind bigint, low int, high int")


def _without(text: bytes, low: np.ndarray, high: np.ndarray) -> tuple[bytes, list[dict]]:
    """A text without the bytes from each ``low`` up to ``high``, and the removed spans."""
    if not len(low):
        return text, []
    order = np.argsort(low)
    low, reach = low[order], np.maximum.accumulate(high[order])
    new = np.r_[True, low[1:] > reach[:-1]]
    begin, end = low[new].tolist(), reach[np.r_[new[1:], True]].tolist()
    kept = b"".join([text[a:b] for a, b in zip([0, *end], [*begin, len(text)])])
    return kept, [{"start": a, "end": b} for a, b in zip(begin, end)]


def remove_repeats(documents: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts more than once.

    ``documents`` has doc_id (bigint) and text, read as UTF-8 bytes. With ``keep_first`` the earliest copy
    stays (by doc_id, then position); without it all copies go. Strings are judged on the input and never
    cross documents. Returns doc_id, n_bytes, kept (binary; a cut may split a character) and spans (start and
    end of each removed run), one row per input row. A null text counts as empty. Rows that repeat
    exactly are copies of each other; with ``keep_first`` they are treated alike.
    """
    binary = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    documents = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), binary.alias("bytes"))

    @F.pandas_udf("key array<bigint>, kind array<bigint>, first array<int>, last array<int>")
    def split(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([segments(t, length) for t in texts], columns=["key", "kind", "first", "last"])

    found = documents.select("doc_id", "row_key", split("bytes").alias("s"))
    found = found.select("doc_id", "row_key", F.explode(F.arrays_zip("s.key", "s.kind", "s.first", "s.last")).alias("s"))
    place = F.struct("doc_id", "row_key", F.col("s.first").alias("first")).alias("place")
    found = written(found.select("s.key", "s.kind", place, "s.last"), "repeats-segments")
    again = found.groupBy("key").count().where("count > 1").select("key")
    again = join_side(written(again, "repeats-anchors"), 24)
    found = written(found.join(again, "key", "left_semi"), "repeats-candidates")

    kinds = found.groupBy("key", "kind").agg(F.count("*").alias("n"), F.min(F.struct("place", "last")).alias("one"))
    kinds = written(kinds.select("key", "kind", "n", "one.*"), "repeats-kinds")
    mixed = join_side(written(kinds.groupBy("key").count().where("count > 1").select("key"), "repeats-mixed"), 24)
    partly = written(_matches(documents, kinds.join(mixed, "key", "left_semi").drop("n"), length, keep_first), "repeats-matches")
    whole = kinds.where("n > 1").select("key", "kind", F.col("place").alias("earliest"))
    whole = found.join(join_side(written(whole, "repeats-copies"), 60), ["key", "kind"])
    whole = whole.where("place > earliest") if keep_first else whole
    partly = found.join(join_side(partly, 48), ["key", "kind"])
    first = F.col("place.first")
    gone = whole.select("place.row_key", first.alias("low"), (F.col("last") + length).alias("high"))
    gone = gone.union(partly.select("place.row_key", (first + F.col("low")).alias("low"), (first + F.col("high") + length).alias("high")))
    gone = written(gone.distinct().groupBy("row_key").agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high")), "repeats-spans")

    @F.pandas_udf("kept binary, spans array<struct<start int, end int>>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        none = np.array([], np.int64)
        for texts, lows, highs in batches:
            rows = [_without(t, none if a is None else np.asarray(a), none if b is None else np.asarray(b)) for t, a, b in zip(texts, lows, highs)]
            yield pd.DataFrame(rows, columns=["kept", "spans"])

    out = documents.join(gone, "row_key", "left").select("doc_id", F.length("bytes").cast("bigint").alias("n_bytes"), cut("bytes", "low", "high").alias("c"))
    return out.select("doc_id", "n_bytes", "c.kept", "c.spans")
