import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from llm import packing
from llm.packing import Neighbours, fill_windows, pack

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def test_every_token_is_packed_once(spark, documents):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    docs = documents.select("doc_id", "text").union(spark.createDataFrame([(20, "a special <|endoftext|> token"), (21, "日本 🙂 \u00a0 tab\t")], "doc_id bigint, text string"))
    want = sorted(str((r.doc_id, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0])) for r in docs.collect())
    rows = pack(docs, RANKS, window=256).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u2" if len(r.ids) == 2 * r.length else "<u4")
        assert len(ids) == r.length and r.ids_crc32 == zlib.crc32(ids.astype("<u4").tobytes())
        texts[r.doc_id, r.doc_tokens].append((r.start, ids.tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256 and end.bit_count() == 1  # no padding
    copies = {k for k, v in texts.items() if len({s for s, _ in v}) < len(v)}
    got = sorted(str((doc, [i for _, ids in sorted(v) for i in ids])) for (doc, n), v in texts.items() if (doc, n) not in copies)
    assert set(got) <= set(want) and len(got) >= 15
    assert sum(r.length for r in rows) == sum(len(eval(w)[1]) for w in want)


def test_no_documents(no_documents):
    assert pack(no_documents, RANKS).count() == 0


def test_a_window_is_filled_with_the_most_similar_parts():
    like = np.array([5, 6, 7, 8], np.int64)
    parts = [like, np.array([1, 2, 3, 4]), np.array([5, 6, 7, 9]), np.array([1, 2, 3, 3])]
    frequency = np.bincount(np.concatenate([np.unique(p) for p in parts]))
    windows = fill_windows(parts, Neighbours(parts, frequency, 4, 4.0), 8)
    assert [[p for p, _, _ in w] for w in windows] == [[0, 2], [1, 3]]


def test_similar_documents_meet_in_a_corpus_of_many_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 1 << 11)
    r = random.Random(3)
    words = """river boat fish horse farm wheat piano song opera court judge law goal team match bread oven
        butter planet star moon doctor nurse fever paint canvas museum train station ticket king queen castle
        snow ice winter bank money loan school teacher lesson engine wheel motor forest tree leaf phone call
        message cotton shirt dress coffee tea sugar island beach sand""".split()
    # Made-up documents: 30 on each of 20 topics, which is their number modulo 20.
    text = lambda topic: " ".join(r.choice(["the", "of", "and", *words[3 * topic : 3 * topic + 3]]) for _ in range(60))
    docs = spark.createDataFrame([(i, text(i % 20)) for i in range(600)], "doc_id bigint, text string")
    sequences = defaultdict(set)
    for row in pack(docs.repartition(4), RANKS, window=512).collect():
        sequences[row.sequence_id].add(row.doc_id)
    alike = [a % 20 == b % 20 for docs in sequences.values() for a in docs for b in docs if a < b]
    assert len(alike) > 500 and sum(alike) / len(alike) > 0.6
