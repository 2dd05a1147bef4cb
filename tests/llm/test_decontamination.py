import re

from llm_texts import prose
from llm.decontamination import find_leaks


def shingles(text):
    w = re.findall(r"\w+", (text or "").lower())
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_leaks_match_exact_containment(spark, documents):
    items = [(i, " ".join(prose(100 + i, 8 + 5 * i))) for i in range(12)]
    items += [(50, items[3][1]), (51, None), (52, ""), (53, "one"), (None, "no id for this item at all")]
    long = prose(7, 3_000)
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    for i, text in items[:12]:
        rows.append((1_000 + i, " ".join(long[: 250 * i]) + " " + text.upper().replace(" ", ", ") + " " + " ".join(long[250 * i :])))
        words = text.split()
        rows.append((2_000 + i, " ".join([*long[:99], *words[: len(words) // 2]])))  # half an item is no leak
        rows.append((3_000 + i, " ".join([*words[:-1], "other", *long[:99]])))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in find_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    want = {}
    for d, text in rows:
        held = shingles(text)
        for i, item in items:
            own = shingles(item)
            if own and i != 50 and len(own & held) / len(own) >= 0.8:
                want[d, i] = len(own & held) / len(own)
    assert got == want
    assert len(want) > 20


def test_empty_tables(spark, documents, no_documents):
    items = spark.createDataFrame([(1, "one")], "item_id bigint, text string")
    assert find_leaks(no_documents, items).count() == 0
    none = find_leaks(documents, items.where("false"))
    assert none.count() == 0 and none.columns == ["doc_id", "item_id", "n_items", "containment"]
