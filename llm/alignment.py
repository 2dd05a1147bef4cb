"""How the tokens of two tokenizers correspond.

Both tokenizers cut the same bytes. Where they cut at the same place, both sides are closed, so the tokens between two
such places form a group, and every token of one side is linked with every token of the other side of its group.

Documents are handled in blocks, each as a few Arrow tables: token lists are flattened with their document's number,
byte lengths are summed up within documents, a hash join finds the ends that both sides have, and a second one
links the tokens of each group. A block counts in how many of its documents two ids are linked. Spark adds
the counts of all blocks up, and sends each block the totals of its own pairs.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.shipping import ship_by_value
from llm.packing import PATTERN
from llm.tables import join_side, written

ship_by_value(__name__)

BLOCK_BYTES = 1 << 20
PAIR_BYTES = 40
SEPARATORS = ",|;"


class Alignment(NamedTuple):
    """``documents``: one row per document. ``links``: a, b, count and best of every linked pair of ids."""

    documents: DataFrame
    links: DataFrame


class Tokenizers:
    """A byte-level and a SentencePiece tokenizer, sent to the tasks as the bytes of their files."""

    def __init__(self, ranks_path: str, pieces_path: str):
        with open(ranks_path, "rb") as ranks, open(pieces_path, "rb") as pieces:
            self.files = ranks.read(), pieces.read()
        self.loaded = False

    def __getstate__(self) -> dict:
        return {"files": self.files, "loaded": False}

    def load(self) -> None:
        if self.loaded:
            return
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.files[0].splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=self.files[1])
        piece = lambda i: bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i) else self.pieces.id_to_piece(i).replace("▁", " ").encode()
        self.bytes_a = pa.array(sorted(ranks, key=ranks.get), pa.large_binary())
        self.bytes_b = pa.array(map(piece, range(self.pieces.get_piece_size())), pa.large_binary())
        self.ids = max(len(self.bytes_a), len(self.bytes_b))
        self.printed = pa.array([f"{i}{s}" for s in SEPARATORS for i in range(self.ids)], pa.large_binary())
        self.loaded = True

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Token ids of each text with a space before it (which the second tokenizer adds by itself)."""
        ids = [self.encoding.encode_to_numpy(" " + t) for t in texts]
        offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        a = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *ids]).astype(np.int32)))
        return a, pa.array(self.pieces.encode(texts, num_threads=1), pa.list_(pa.int32()))


def _text_bytes(tokens: pa.Array, of_id: pa.Array) -> tuple[np.ndarray, memoryview]:
    """Length of each token, and the bytes of all of them in a row."""
    taken = of_id.take(tokens)
    offsets = np.frombuffer(taken.buffers()[1], np.int64)[: len(taken) + 1]
    return np.diff(offsets), memoryview(taken.buffers()[2] or b"").cast("B")[: offsets[-1]]


def _spelled(lists: pa.ListArray, of_id: pa.Array, texts: list[bytes]) -> np.ndarray:
    """Whether the tokens of each text join to its bytes."""
    lengths, joined = _text_bytes(lists.flatten(), of_id)
    ends = np.concatenate([[0], np.cumsum(lengths)])[lists.offsets.to_numpy()]
    return np.array([joined[s:e] == t for s, e, t in zip(ends, ends[1:], texts)], bool)


def _tokens(lists: pa.ListArray, of_id: pa.Array) -> pa.Table:
    """One row per token: its document's number, id and end in that document's bytes."""
    tokens, doc = lists.flatten(), pc.list_parent_indices(lists).cast(pa.int64())
    total = pc.cumulative_sum(pa.array(_text_bytes(tokens, of_id)[0]))
    before = np.concatenate([[0], total.to_numpy()])[lists.offsets.to_numpy()[:-1]]
    return pa.table({"doc": doc, "id": tokens, "end": pc.subtract(total, pa.array(before).take(doc))})


def _grouped(a: pa.Table, b: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The document of every group, and the group number of every token of both sides."""
    # One number stands for document and end: no text is longer than the greatest end.
    span = 1 + (pc.max(a["end"]).as_py() or 0)
    place = lambda t: t["doc"].to_numpy() * span + t["end"].to_numpy()
    ends_a, ends_b = (pa.table({"place": place(t)}) for t in (a, b))
    shared = np.sort(ends_a.join(ends_b, "place", join_type="inner", use_threads=False)["place"].to_numpy())
    return shared // span, np.searchsorted(shared, ends_a["place"].to_numpy()), np.searchsorted(shared, ends_b["place"].to_numpy())


def _printed(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, groups: int, tokenizers: Tokenizers) -> pa.Array:
    """Ids and separators of all groups in order: ``a1,a2|b1;a3|b2,b3;``, one array item per token."""
    n_a, n_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    last = lambda group: np.diff(group, append=groups) > 0
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + (np.cumsum(n_b) - n_b)[group_a]] = a + tokenizers.ids * last(group_a)
    order[np.arange(len(b)) + np.cumsum(n_a)[group_b]] = b + 2 * tokenizers.ids * last(group_b)
    return tokenizers.printed.take(pa.array(order))


def _links(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, doc: np.ndarray, ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked id pairs of every document, sorted by document: its number, the pair as ``a * ids + b``, and how many links there are."""

    def side(tokens: np.ndarray, group: np.ndarray, name: str) -> pa.Table:
        # Equal ids of a group are counted first, so a long run of one character doesn't give all its pairs.
        key, shared = group * ids + tokens, np.bincount(group)[group] > 1
        counted = pa.table({"key": key[shared]}).group_by("key", use_threads=False).aggregate([([], "count_all")])
        alone = pa.table({"key": key[~shared], "count_all": np.ones(len(key) - shared.sum(), np.int64)})
        counted = pa.concat_tables([counted.select(alone.column_names), alone])
        of_group, token = np.divmod(counted["key"].to_numpy(), ids)
        return pa.table({"group": of_group, name: token, f"n_{name}": counted["count_all"]})

    links = side(a, group_a, "a").join(side(b, group_b, "b"), "group", join_type="inner", use_threads=False)
    key = (doc[links["group"].to_numpy()] * ids + links["a"].to_numpy()) * ids + links["b"].to_numpy()
    summed = pa.table({"key": key, "n": pc.multiply(links["n_a"], links["n_b"])}).group_by("key", use_threads=False).aggregate([("n", "sum")]).sort_by("key")
    return *np.divmod(summed["key"].to_numpy(), ids * ids), summed["n_sum"].to_numpy()


def _per_document(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the values of each document, whose values lie between two of the ``ends``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])


def _aligner(tokenizers: Tokenizers, schema: pa.Schema, keep_groups: bool):
    """Function from batches of (doc_id, text) to rows of documents and one row with the linked pairs of each block."""

    def block(number: int, ids: list, texts: list[str | None]) -> pa.Table:
        whole = [t or "" for t in texts]
        lists = tokenizers.encode(whole)
        spaced = [b" " + t.encode() for t in whole]
        fits = np.array([t != "" for t in whole]) & _spelled(lists[0], tokenizers.bytes_a, spaced) & _spelled(lists[1], tokenizers.bytes_b, spaced)
        # Documents without tokens keep their number, but their lists are empty.
        a, b = (pc.if_else(pa.array(fits), x, pa.scalar([], x.type)) for x in lists)
        a, b = _tokens(a, tokenizers.bytes_a), _tokens(b, tokenizers.bytes_b)
        doc, group_a, group_b = _grouped(a, b)
        docs = len(ids)
        text = _printed(a["id"].to_numpy(), b["id"].to_numpy(), group_a, group_b, len(doc), tokenizers)
        printed = memoryview(text.buffers()[2] or b"")
        n_a, n_b = (np.bincount(t["doc"].to_numpy(), minlength=docs) for t in (a, b))
        ends = np.frombuffer(text.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(n_a + n_b)])]
        groups = [printed[s : max(s, e - 1)] for s, e in zip(ends, ends[1:])]

        of_link, pair, times = _links(a["id"].to_numpy(), b["id"].to_numpy(), group_a, group_b, doc, tokenizers.ids)
        pair = pa.array(pair).dictionary_encode()
        held = np.bincount(pair.indices.to_numpy(), minlength=len(pair.dictionary))
        id_a, id_b = np.divmod(pair.dictionary.to_numpy(), tokenizers.ids)
        offsets = np.searchsorted(of_link, np.arange(docs + 1)).astype(np.int32)
        nested = lambda values: pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))
        columns = {
            "doc_id": pa.array(ids, schema.field("doc_id").type), "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(doc, minlength=docs),
            "n_links": _per_document(times, offsets), "groups_sha256": [hashlib.sha256(g).hexdigest() if g else "" for g in groups],
            "groups": [bytes(g).decode() if keep_groups else None for g in groups], "pair": nested(pair.indices.to_numpy()), "times": nested(times),
        }
        rows = pa.table({name: pa.array(c) if not isinstance(c, pa.Array) else c for name, c in columns.items()})
        pairs = pa.table({"a": pa.array([id_a], pa.list_(pa.int32())), "b": pa.array([id_b], pa.list_(pa.int32())), "held": pa.array([held], pa.list_(pa.int32()))})
        both = pa.concat_tables([rows, pairs], promote_options="permissive")
        both = both.append_column("block", pa.array(np.full(docs + 1, number))).append_column("is_pairs", pa.array([False] * docs + [True]))
        return both.select(schema.names).cast(schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers.load()
        number, size = TaskContext.get().partitionId() << 36, 0
        ids, texts = [], []
        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                ids.append(doc_id)
                texts.append(text)
                size += len(text or "")
                if size >= BLOCK_BYTES:
                    yield from block(number, ids, texts).to_batches()
                    number, size, ids, texts = number + 1, 0, [], []
        if ids:
            yield from block(number, ids, texts).to_batches()

    return align


def _add_totals(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum up the corpus-wide counts of each document's links, for the documents of one block."""
    count, best = np.zeros((2, pairs.num_rows), np.int64)
    at = pairs["pair"].to_numpy()
    count[at], best[at] = pairs["count"].to_numpy(), pairs["best"].to_numpy(zero_copy_only=False)
    lists = documents["pair"].combine_chunks()
    ends, pair = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten().to_numpy()
    times = documents["times"].combine_chunks().flatten().to_numpy()
    total = lambda values: pa.array(_per_document(times * values[pair], ends))
    return documents.drop_columns(["block", "pair", "times"]).append_column("n_best", total(best)).append_column("count_sum", total(count))


def align(documents: DataFrame, tokenizers: Tokenizers, keep_groups: bool = False) -> Alignment:
    """Align the tokens of both tokenizers in every text of (doc_id, text).

    ``links`` has every pair of ids linked anywhere, in how many documents (``count``), and whether no other partner of
    ``a`` has a higher count (``best``). ``documents`` has per input row doc_id, the numbers of tokens (n_a, n_b), groups
    and links, the links whose pair is best (n_best), the sum of the links' counts (count_sum), and the groups written as
    ``a1,a2|b1;a3|b2,b3`` with their SHA-256 (``groups`` is null unless ``keep_groups``).

    Special tokens in a text are plain text. A text has no tokens if it is null or empty or if a tokenizer changes its bytes;
    its numbers are zero and its texts empty. Repeated rows and ids count each time. No document gives no rows. Other
    columns are ignored. A text of any length is kept whole in one block.
    """
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"block bigint, is_pairs boolean, doc_id {doc_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, groups_sha256 string, "
        "pair array<int>, times array<int>, a array<int>, b array<int>, held array<int>"
    )
    empty = documents.sparkSession.createDataFrame([], schema)
    found = written(documents.select("doc_id", "text").mapInArrow(_aligner(tokenizers, empty.toArrow().schema, keep_groups), schema), "alignment-blocks")
    pairs = found.where("is_pairs").select("block", F.posexplode(F.arrays_zip("a", "b", "held")).alias("pair", "p")).select("block", "pair", "p.*")
    counted = written(pairs.groupBy("a", "b").agg(F.sum("held").alias("count")), "alignment-counts")
    highest = counted.groupBy("a").agg(F.max("count").alias("highest"))
    links = written(counted.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")), "alignment-links")
    totals = pairs.select("block", "pair", "a", "b").join(join_side(links, PAIR_BYTES), ["a", "b"]).select(F.col("block").alias("of_block"), "pair", "count", "best")
    rows = found.where("not is_pairs").drop("is_pairs", "a", "b", "held")
    out = f"doc_id {doc_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, groups_sha256 string, n_best bigint, count_sum bigint"
    return Alignment(rows.groupBy("block").cogroup(totals.groupBy("of_block")).applyInArrow(_add_totals, out), links)
