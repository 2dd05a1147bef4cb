from collections import Counter

import pytest

from llm import repeats


def plain(rows, length, keep_first):
    """Remaining bytes of each (order, text) row."""
    seen, first = Counter(), {}
    for k, text in rows:
        for s in range(len(text) - length + 1):
            seen[text[s : s + length]] += 1
            first.setdefault(text[s : s + length], (k, s))
    out = {}
    for k, text in rows:
        gone = set()
        for s in range(len(text) - length + 1):
            x = text[s : s + length]
            if seen[x] > 1 and not (keep_first and first[x] == (k, s)):
                gone.update(range(s, s + length))
        out[k] = bytes(b for i, b in enumerate(text) if i not in gone)
    return out


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("length", [7, 100])
def test_passages_match_a_plain_search(spark, monkeypatch, length, keep_first):
    from llm_texts import prose

    monkeypatch.setattr(repeats, "CHUNK_SEGMENTS", 4)  # many crowded anchors
    shared = " ".join(prose(50, 40))
    rows = [(k, " ".join(prose(k, 15)) + shared[k : 200 - 3 * k] + "ü".join(prose(k + 60, 9))) for k in range(25)]
    rows += [(30, rows[3][1]), (31, "ab" * 90), (32, ""), (33, "é" * 130)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), length, keep_first).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == plain([(k, t.encode()) for k, t in rows], length, keep_first)
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.spans) for r in found)


def test_odd_rows(documents, no_documents):
    rows = repeats.remove_repeats(documents, 400, keep_first=False).collect()
    assert len(rows) == documents.count()
    kept = {r.doc_id: bytes(r.kept) for r in rows}
    assert kept[3] == kept[11] == kept[4] == kept[5] == b"" and kept[7] == b"one"
    assert kept[13] == b""  # one letter over and over repeats itself
    assert repeats.remove_repeats(no_documents).count() == 0
