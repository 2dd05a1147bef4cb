import re

import numpy as np
import xxhash

from llm import simhash
from llm.graph import components


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    """Smallest id of the rows reachable by close fingerprints, for (id, fingerprint) rows."""
    found, left = [None] * len(prints), set(range(len(prints)))
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            i = todo.pop()
            group.add(i)
            near = {j for j in left if (prints[i][1] ^ prints[j][1]).bit_count() <= max_bits}
            left -= near
            todo += near
        name = min((prints[i][0] for i in group if prints[i][0] is not None), default=None)
        for i in group:
            found[i] = name
    return found


def test_fingerprints_and_components_match_a_plain_search(documents):
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    want = sorted(zip([str(i) for i, _ in prints], [p for _, p in prints], map(str, plain_components(prints, 4))))
    got = sorted((str(r.doc_id), r.fingerprint % (1 << 64), str(r.component_id)) for r in simhash.near_duplicates(documents).collect())
    assert got == want


def test_no_documents_give_no_rows(no_documents):
    assert simhash.near_duplicates(no_documents).count() == 0


def test_random_fingerprints_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 8)  # many crowded values
    rng = np.random.default_rng(0)
    centres = rng.integers(1 << 63, size=12, dtype=np.uint64)
    prints = [int(c) ^ sum(1 << int(b) for b in rng.choice(64, 3, replace=False)) for c in centres for _ in range(25)]
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in set(prints)]
    links = simhash._links(spark.createDataFrame(signed, "fingerprint bigint"), 4)
    name = {r.node: r.component for r in components(links).collect()}
    rows = [(p, p % (1 << 64)) for (p,) in signed]
    for (p, _), want in zip(rows, plain_components(rows, 4)):
        assert name.get(p, p) == want


def test_plan_always_covers_the_distance():
    rng = np.random.default_rng(1)
    for size in (0, 1, 500):
        sample = rng.integers(1 << 63, size=size, dtype=np.uint64)
        for bits in (0, 1, 4, 7):
            plan = simhash.plan_search(sample, 1000 * size, bits)
            limits = [max(f.bit_count() for f in flips) for _, flips in plan]
            assert sum(x + 1 for x in limits) == bits + 1
            assert sum(mask for mask, _ in plan).bit_count() == sum(mask.bit_count() for mask, _ in plan)


def test_components_of_a_long_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 160)] + [(7, 7), (200, None)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}
