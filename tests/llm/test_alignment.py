"""Token alignment against a plain search over made-up texts."""

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from llm import alignment as module
from llm.alignment import Tokenizers, align

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizers():
    return Tokenizers(f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model")


def plain_alignment(rows, tokenizers):
    """Groups as lists of ids on both sides, by walking along the bytes."""
    tokenizers.load()
    byte_level = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    of_a, of_b = tokenizers.bytes_a.to_pylist(), tokenizers.bytes_b.to_pylist()
    grouped = []
    for _, text in rows:
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids
        b = tokenizers.pieces.encode(text or "")
        whole = (" " + (text or "")).encode()
        groups = []
        if text and b"".join(of_a[i] for i in a) == whole == b"".join(of_b[i] for i in b):
            side_a, side_b, at_a, at_b = [], [], 0, 0
            a, b = a[::-1], b[::-1]
            while a or b:
                if at_a <= at_b:
                    side_a.append(a.pop())
                    at_a += len(of_a[side_a[-1]])
                else:
                    side_b.append(b.pop())
                    at_b += len(of_b[side_b[-1]])
                if at_a == at_b:
                    groups.append((side_a, side_b))
                    side_a, side_b = [], []
        grouped.append(groups)
    links = [Counter((a, b) for side_a, side_b in groups for a in side_a for b in side_b) for groups in grouped]
    counts = Counter(pair for found in links for pair in found)
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    out = []
    for (doc_id, _), groups, found in zip(rows, grouped, links):
        printed = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        best = sum(n for (a, b), n in found.items() if counts[a, b] == highest[a])
        sizes = sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(found.values())
        out.append((doc_id, *sizes, best, sum(n * counts[p] for p, n in found.items()), hashlib.sha256(printed.encode()).hexdigest() if groups else "", printed))
    return out, counts


@pytest.mark.parametrize("block_bytes", [module.BLOCK_BYTES, 3_000])
def test_equals_a_plain_search(spark, documents, tokenizers, monkeypatch, block_bytes):
    monkeypatch.setattr(module, "BLOCK_BYTES", block_bytes)
    odd = ["中文 and 日本語 mixed", "<|endoftext|> and <s> are text", "a ▁ b", "\x00\t\r\n  x", "🙂🙂 naïve", " " * 500, "1234567890" * 30, "Hello world, hello world"]
    docs = documents.union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id bigint, text string").withColumns({c: F.lit("") for c in documents.columns[2:]}))
    docs = docs.withColumns({c: F.lit(1) for c in ("a", "pair", "block", "count")})
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    expected, counts = plain_alignment(rows, tokenizers)
    found = align(docs, tokenizers, keep_groups=True)
    got = found.documents.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups").collect()
    assert Counter(map(tuple, got)) == Counter(expected)
    assert {(r.a, r.b): r["count"] for r in found.links.collect()} == counts


def test_no_documents(no_documents, tokenizers):
    assert align(no_documents, tokenizers).documents.count() == 0
