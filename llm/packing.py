"""Training sequences of a fixed length, filled with documents that resemble each other.

Documents are tokenized once. Full windows of a long document become sequences of their own;
only its last part needs company. These parts are sorted by their heaviest BM25 tokens, so that similar
ones stand together however large the corpus is, and are cut into shards of bounded size. In each
shard a BM25 inverted index returns, for a seed, the unused parts that share its rare tokens, and
they fill the seed's window in that order. The last one is cut where the window ends, and the
rest of it is used later. What remains of a shard is cut into lengths of powers of two, which
need no padding. Token frequencies for BM25 are counted over all parts of the corpus.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.shipping import ship_by_value
from llm.tables import written

ship_by_value(__name__)

#: How the vocabulary's text is split before pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
SHARD_TOKENS = 1 << 18
#: Shards that one task packs, one after the other.
TASK_SHARDS = 8
#: Tokens of a part that decide its place; later ones matter only where many parts share the first.
KEY_TOKENS = 8
K1, B = 1.2, 0.75
PIECE = "doc string, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class Encoder:
    """Byte-pair encoder that is sent to the tasks as the bytes of its ranks file."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as f:
            self.ranks = f.read()
        self.encoding = None

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "encoding": None}

    def __call__(self, text: str | None) -> list[int]:
        """Token ids. The special token's string in a text becomes that token."""
        if self.encoding is None:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())}
            self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        text = text or ""
        return self.encoding.encode(text, allowed_special="all") if SPECIAL in text else self.encoding.encode_ordinary(text)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _tokenized(documents: DataFrame, encoder: Encoder, window: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Full windows as finished pieces; last parts with their ids, and without a place (offset is null)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 36
        for b in batches:
            rows = []
            for doc, text in zip(b["doc"], b["text"]):
                ids = np.array([*encoder(text), end_id], "<u4")
                for start in range(0, len(ids), window):
                    part = ids[start : start + window]
                    full = len(part) == window
                    rows.append((doc, start, len(part), _checksum(part), len(ids), number, 0 if full else None, part.astype("<u2" if len(ids) and ids.max() < 1 << 16 else "<u4").tobytes() if keep_ids or not full else None))
                    number += 1
            yield pd.DataFrame(rows, columns=["doc", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]).astype({"offset": "Int64"})

    return documents.select(F.col("doc_id").cast("string").alias("doc"), "text").mapInPandas(cut, PIECE)


def _unpacked(ids: bytes, length: int) -> np.ndarray:
    """Ids of a part, which are stored in two bytes each where they fit."""
    return np.frombuffer(ids, "<u2" if len(ids) == 2 * length else "<u4")


def _frequencies(parts: DataFrame) -> np.ndarray:
    """Number of parts that hold each token id; its size is the vocabulary's."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1, np.int64)
        for b in batches:
            held = [np.unique(_unpacked(x, n)) for x, n in zip(b["ids"], b["length"])]
            more = np.bincount(np.concatenate(held)) if held else total
            total, more = (total, more) if len(total) >= len(more) else (more, total.copy())
            total = total.copy()
            total[: len(more)] += more
        token = np.flatnonzero(total)
        yield pd.DataFrame({"token": token, "n": total[token]})

    rows = parts.select("ids", "length").mapInPandas(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(1 + max((r.token for r in rows), default=0), np.int64)
    for r in rows:
        out[r.token] = r.n
    return out


def _weights(token: np.ndarray, times: np.ndarray, length: np.ndarray | int, frequency: np.ndarray, corpus: int, mean_length: float) -> np.ndarray:
    """BM25 weights of tokens that occur so many times in parts of such length."""
    idf = np.log1p((corpus - frequency[token] + 0.5) / (frequency[token] + 0.5))
    return idf * times * (K1 + 1) / (times + K1 * (1 - B + B * length / mean_length))


def content_key(part: np.ndarray, least: float, frequency: np.ndarray, corpus: int, mean_length: float) -> bytes:
    """The heaviest tokens of a part, heaviest first, as bytes that sort like them.

    Tokens in fewer than ``least`` parts are left out: such parts can't fill a window.
    """
    token, times = np.unique(part, return_counts=True)
    common = frequency[token] >= least
    token, times = token[common], times[common]
    weight = _weights(token, times, len(part), frequency, corpus, mean_length)
    return token[np.argsort(-weight, kind="stable")[:KEY_TOKENS]].astype(">u4").tobytes()


class Neighbours:
    """BM25 inverted index over the parts of one shard."""

    def __init__(self, parts: list[np.ndarray], frequency: np.ndarray, corpus: int, mean_length: float):
        terms = [np.unique(p, return_counts=True) for p in parts]
        self.terms = [t for t, _ in terms]
        token = np.concatenate(self.terms)
        times = np.concatenate([c for _, c in terms]).astype(float)
        part = np.repeat(np.arange(len(parts)), [len(t) for t in self.terms])
        length = np.array([len(p) for p in parts], float)[part]
        weight = _weights(token, times, length, frequency, corpus, mean_length)
        order = np.argsort(token, kind="stable")
        self.part, self.weight = part[order], weight[order]
        self.first = np.searchsorted(token[order], np.arange(len(frequency) + 1))

    def of(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """The unused parts, most similar first; parts without a common token come last, in order."""
        low, sizes = self.first[self.terms[seed]], self.first[self.terms[seed] + 1] - self.first[self.terms[seed]]
        at = np.arange(sizes.sum()) + np.repeat(low - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
        scores = np.bincount(self.part[at], self.weight[at], len(unused))
        left = np.flatnonzero(unused)
        return left[np.argsort(-scores[left], kind="stable")]


def fill_windows(parts: list[np.ndarray], index: Neighbours, window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (part, first token, length). Every token is used once."""
    used, unused, out = np.zeros(len(parts), np.int64), np.ones(len(parts), bool), []
    sizes = np.array([len(p) for p in parts])
    left = int(sizes.sum())
    for seed in range(len(parts)):
        while unused[seed]:
            room = min(window, 1 << (left.bit_length() - 1))  # at the end, powers of two
            sequence = []
            unused[seed] = False
            around = [seed] if sizes[seed] - used[seed] >= room else [seed, *index.of(seed, unused)]
            for part in around:
                take = int(min(room, sizes[part] - used[part]))
                sequence.append((int(part), int(used[part]), take))
                used[part] += take
                unused[part] = used[part] < sizes[part]
                room -= take
                left -= take
                if not room:
                    break
            out.append(sequence)
    return out


def pack(documents: DataFrame, ranks_path: str, window: int = 1024, end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """Pack documents (doc_id, text) into sequences of at most ``window`` tokens, a power of two.

    Returns one row per piece: doc_id, start (the document's tokens before it), length, ids_crc32
    (of the ids as little-endian unsigned 32-bit numbers), doc_tokens, sequence_id, offset in the
    sequence, and ids (little-endian; two bytes each where all of the document's ids fit, else
    four), which are null for full windows unless ``keep_ids``. Each document ends with ``end_id``, so
    null and empty texts have one token. Repeated rows are packed each for itself. Sequences are
    ``window`` or another power of two long, so none needs padding.
    """
    encoder = Encoder(ranks_path)
    pieces = written(_tokenized(documents, encoder, window, end_id, keep_ids), "packing-pieces")
    full, parts = pieces.where("offset is not null"), pieces.where("offset is null")
    corpus, tokens = parts.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    frequency = _frequencies(parts)
    mean_length = tokens / max(1, corpus)
    shards = max(1, -(-tokens // SHARD_TOKENS))
    least = max(2, window / max(1, mean_length))

    @F.pandas_udf("binary")
    def key(ids: pd.Series, length: pd.Series) -> pd.Series:
        return pd.Series([content_key(_unpacked(x, n), least, frequency, corpus, mean_length) for x, n in zip(ids, length)], dtype=object)

    def pack_shard(b: pd.DataFrame, number: int) -> pd.DataFrame:
        ids = [_unpacked(x, n) for x, n in zip(b["ids"], b["length"])]
        rows = []
        for k, sequence in enumerate(fill_windows(ids, Neighbours(ids, frequency, corpus, mean_length), window)):
            offset = 0
            for part, first, n in sequence:
                own = ids[part][first : first + n]
                rows.append((b["doc"][part], b["start"][part] + first, n, _checksum(own), b["doc_tokens"][part], number + k, offset, own.tobytes()))
                offset += n
        return pd.DataFrame(rows, columns=["doc", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    def pack_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Cut sorted parts into shards. The last shard has half to one and a half times the usual size, if there are enough parts."""
        number, waiting = (1 << 62) + (TaskContext.get().partitionId() << 36), None
        for b in batches:
            waiting = b if waiting is None else pd.concat([waiting, b], ignore_index=True)
            while waiting["length"].sum() >= 1.5 * SHARD_TOKENS:
                size = int(np.searchsorted(waiting["length"].cumsum(), SHARD_TOKENS)) + 1
                yield pack_shard(waiting[:size], number)
                number, waiting = number + (1 << 24), waiting[size:].reset_index(drop=True)
        if waiting is not None and len(waiting):
            yield pack_shard(waiting, number)

    place = ["key", "sequence_id"]  # the number splits parts with the same key
    ordered = parts.withColumn("key", key("ids", "length")).repartitionByRange(-(-shards // TASK_SHARDS), *place).sortWithinPartitions(*place)
    packed = ordered.drop("key").mapInPandas(pack_sorted, PIECE)
    doc_id = F.col("doc").cast(documents.schema["doc_id"].dataType).alias("doc_id")
    return full.union(packed).select(doc_id, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids")
