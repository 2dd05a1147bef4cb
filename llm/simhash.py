"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

A document's 64-bit fingerprint takes the majority, bit by bit, of its shingles' hashes.
Documents are linked if their fingerprints differ in few bits, and linked documents form
components.

The search splits the 64 bits into parts. If two fingerprints differ in at most ``d`` bits
and the parts' own limits plus one add up to ``d + 1``, then at least one part keeps its limit.
Correlated bits go into one part, so that the others stay selective. The limits are unequal: a
dynamic programme picks the cheapest ones from the candidates that each part would give.
Every fingerprint is written under the part values within that part's limit, and those that meet
are verified on all bits. A crowded value is cut into chunks that meet pairwise, so no task
gets more than a bounded number of fingerprints, and tasks return a spanning forest
of links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.functions.shipping import ship_by_value
from llm.graph import components
from llm.tables import join_side, written

ship_by_value(__name__)

HASH_SEED = 42
BITS = 64
PART_COUNTS = (3, 4, 5, 6)
#: Fingerprints that the driver gets to plan the parts. They steer the cost only, not the result.
PLAN_SAMPLE = 8_000
#: Costs of a written key and of a compared pair, in arbitrary but equal units.
KEY_COST, PAIR_COST = 100.0, 1.0
CHUNK = 1_024
COMPARED_AT_ONCE = 1 << 22
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """Fingerprint of a text as a signed 64-bit number; zero if it has no words.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than a
    shingle takes has one shingle, the whole sequence. Repeated shingles count each time.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    k = min(words_per_shingle, len(words))
    first, last = (ends - sizes)[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(BITS, np.int64)
    for at in range(0, len(first), SHINGLES_AT_ONCE):
        some = slice(at, at + SHINGLES_AT_ONCE)
        hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(first[some], last[some])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(first)).tobytes(), "big", signed=True)


def fingerprints(text: Column, words_per_shingle: int) -> Column:
    """Fingerprint column (bigint) of a text column."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return of(text)


def _parts(bits: np.ndarray, count: int) -> list[list[int]]:
    """Split bit positions into ``count`` parts of like size, correlated ones together."""
    spread = bits - bits.mean(axis=0)
    scale = np.sqrt((spread**2).sum(axis=0)) + 1e-9
    alike = np.abs(spread.T @ spread) / np.outer(scale, scale)
    left, parts = list(range(BITS)), []
    for k in range(count):
        size = -(-len(left) // (count - k))
        part = [left.pop(0)]
        while len(part) < size:
            part.append(left.pop(int(np.argmax(alike[np.ix_(left, part)].sum(axis=1)))))
        parts.append(part)
    return parts


def _flips(part: list[int], limit: int) -> list[int]:
    """All ways to flip up to ``limit`` bits of a part; none for a part that isn't searched."""
    return [sum(1 << b for b in c) for k in range(limit + 1) for c in combinations(part, k)]


def plan_search(sample: np.ndarray, total: int, max_bits: int) -> list[tuple[int, list[int]]]:
    """Parts to search, as (mask, flips), with the lowest estimated cost over ``total`` fingerprints."""
    sample = sample if len(sample) else np.zeros(1, np.uint64)
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
    best, plan = np.inf, []
    pairs_in_all = (total / len(sample)) ** 2
    for count in PART_COUNTS:
        parts = _parts(bits, count)
        table = {0: (0.0, [])}  # limits spent so far: cost, chosen limits
        for part in parts:
            mask = np.uint64(sum(1 << b for b in part))
            costs = {0: 0.0}
            near = 0.0
            for limit in range(min(2, max_bits) + 1):
                # Pairs that agree in the part but for ``limit`` given bits.
                for c in combinations(part, limit):
                    rest = mask & ~np.uint64(sum(1 << b for b in c))
                    n = np.unique(sample & rest, return_counts=True)[1].astype(float)
                    near += (n * (n - 1)).sum() / 2
                    if limit == 2:  # one count stands for all; exact ones would cost more than they save
                        near += (n * (n - 1)).sum() / 2 * (len(part) * (len(part) - 1) / 2 - 1)
                        break
                expected = total**2 / 2 * len(_flips(part, limit)) / 2.0 ** len(part)
                costs[limit + 1] = KEY_COST * total * len(_flips(part, limit)) + PAIR_COST * (near * pairs_in_all + expected)
            step: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, limits) in table.items():
                for more, extra in costs.items():
                    if spent + more <= max_bits + 1 and cost + extra < step.get(spent + more, (np.inf, []))[0]:
                        step[spent + more] = (cost + extra, [*limits, more - 1])
            table = step
        cost, limits = table.get(max_bits + 1, (np.inf, []))
        if cost < best:
            best = cost
            plan = [(sum(1 << b for b in p), _flips(p, limit)) for p, limit in zip(parts, limits) if limit >= 0]
    return plan


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _part_keys(part: int, mask: int, flips: list[int]) -> Column:
    """Keys of a fingerprint's own value of a part and of the values within the part's limit."""
    value = F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))
    return F.transform(F.array(*[F.lit(_signed(f)) for f in flips]), lambda flip: F.xxhash64(F.lit(part), value.bitwiseXOR(flip)))


def forest(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that hold together all fingerprints connected within ``values``, at most one for each."""
    left, links = np.unique(values), []
    if len(left) ** 2 <= COMPARED_AT_ONCE:
        close = np.bitwise_count(left[:, None] ^ left[None, :]) <= max_bits
        left = left[close.sum(axis=1) > 1]
    while len(left):
        root, reached, left = left[0], left[:1], left[1:]
        while len(reached) and len(left):
            rows = max(1, COMPARED_AT_ONCE // len(left))
            hit = (np.bitwise_count(reached[:rows, None] ^ left[None, :]) <= max_bits).any(axis=0)
            links += [(int(root), int(x)) for x in left[hit]]
            reached, left = np.concatenate([reached[rows:], left[hit]]), left[~hit]
    return links


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) between distinct fingerprints, enough to connect all that lie within ``max_bits``."""
    spark = distinct.sparkSession
    total = distinct.count()
    sample = [r[0] for r in distinct.orderBy(F.xxhash64("fingerprint")).limit(PLAN_SAMPLE).collect()]
    plan = plan_search(np.array(sample, np.int64).view(np.uint64), total, max_bits)
    keys = F.array(*[_part_keys(k, mask, flips) for k, (mask, flips) in enumerate(plan)])
    rows = distinct.select("fingerprint", F.explode(F.flatten(keys)).alias("key"))
    written_keys = total * sum(len(flips) for _, flips in plan)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunk = max(CHUNK, written_keys // (4 * tasks))
    crowded = rows.groupBy("key").count().where(F.col("count") > chunk)
    crowded = crowded.select("key", F.ceil(F.col("count") / chunk).cast("int").alias("chunks"))
    crowded = join_side(written(crowded, "simhash-crowded"), 24)
    mine = F.pmod(F.xxhash64("fingerprint", F.lit("chunk")), "chunks").cast("int")
    meet = F.transform(
        F.sequence(F.lit(0), F.col("chunks") - 1),
        lambda other: F.xxhash64("key", F.least(mine, other), F.greatest(mine, other)),
    )
    rows = rows.join(crowded, "key", "left")
    rows = rows.select("fingerprint", F.explode(F.when(F.col("chunks").isNull(), F.array("key")).otherwise(meet)).alias("key"))

    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"key": np.array([], np.int64), "fingerprint": np.array([], np.int64)})
        for b in _with_end(batches):
            now = rest if b is None else pd.concat([rest, b[["key", "fingerprint"]]], ignore_index=True)
            key = now["key"].to_numpy()
            cuts = np.flatnonzero(np.diff(key)) + 1
            if b is None:
                cuts = np.r_[cuts, len(key)]
            starts = np.r_[0, cuts]
            values, links = now["fingerprint"].to_numpy().view(np.uint64), []
            for s, e in zip(starts[:-1], starts[1:]):
                if e - s > 1:
                    links += forest(values[s:e], max_bits)
            rest = now.iloc[starts[-1] :]
            if links:
                yield pd.DataFrame(np.array(links, np.uint64).view(np.int64), columns=["a", "b"])

    return rows.repartition(tasks, "key").sortWithinPartitions("key").mapInPandas(connect, "a bigint, b bigint")


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    """The batches, then None."""
    yield from batches
    yield None


def near_duplicates(documents: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and component of each document (doc_id, text).

    Returns doc_id, fingerprint (bigint) and component_id, one row per input row. component_id
    is the smallest doc_id that can be reached by links of at most ``max_bits`` differing bits,
    the document's own included; it is null if no document of the component has an id. Null,
    empty and blank texts have the fingerprint zero and are linked like any other.
    """
    prints = documents.select("doc_id", fingerprints(F.col("text"), words_per_shingle).alias("fingerprint"))
    prints = written(prints, "simhash-fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    linked = components(_links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named = written(named, "simhash-components")
    lowest = join_side(written(named.groupBy("component").agg(F.min("first").alias("component_id")), "simhash-lowest"), 32)
    named = join_side(written(named.join(lowest, "component").select("fingerprint", "component_id"), "simhash-named"), 32)
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
