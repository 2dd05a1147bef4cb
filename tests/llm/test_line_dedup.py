import random

from llm.line_dedup import MIN_WORDS, dedup_lines


def one_edit(a, b):
    """Whether one word changed, added or left out turns one line into the other."""
    a, b = a.split(" "), b.split(" ")
    if min(len(a), len(b)) < MIN_WORDS or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_dedup(rows):
    first = {}
    for doc, text in sorted(rows):
        for pos, line in enumerate((text or "").split("\n")):
            first.setdefault(line.strip(" "), (doc, pos))
    near = {x for x in first if any(first[y] < first[x] and one_edit(x, y) for y in first)}
    keep = lambda doc, pos, line: not line or line not in near and first[line] == (doc, pos)
    return {doc: "\n".join(x for i, x in enumerate(text.split("\n")) if keep(doc, i, x.strip(" "))) for doc, text in rows}


def test_lines_match_a_plain_search(spark):
    r = random.Random(5)
    lines = ["", "short", " short "] + [" ".join(r.choice("abc") for _ in range(r.randint(3, 9))) for _ in range(200)]
    rows = [(d, "\n".join(r.choice(lines) for _ in range(r.randint(1, 9)))) for d in range(120)]
    got = {x.doc_id: x.text for x in dedup_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == plain_dedup(rows)


def test_odd_rows_keep_their_place(documents, no_documents):
    out = dedup_lines(documents)
    assert out.columns == [c for c in documents.columns if c != "n_removed"] + ["n_lines", "n_removed"]
    rows = out.collect()
    assert len(rows) == documents.count()
    text = {r.doc_id: r.text for r in rows if r.doc_id not in (None, 10, 11)}
    assert (text[4], text[5], text[6]) == (None, "", " \t\n ")
    assert text[12] == "same line here again now\nsecond line of the text\n"
    assert text[3] == "" and text[1] != ""
    assert {r.text for r in rows if r.doc_id == 10} >= {"the same id again"}
    assert {r.text for r in rows if r.doc_id is None} == {"no id", None}
    assert dedup_lines(no_documents).count() == 0


def test_plan_stays_in_the_jvm(documents):
    plan = dedup_lines(documents)._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))


def distance(a, b):
    """Number of words to change, add or leave out."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_long_lines_may_differ_in_more_words(spark):
    r = random.Random(8)
    word = lambda: f"w{r.randrange(500)}"
    lines = []
    for n in (39, 40, 41, 59, 60, 100, 130):
        first = [word() for _ in range(n)]
        for edits in [0, 1, 2, 2, 2, 3, 3, 4, 5, 5, 6, 7]:
            line = list(first)
            for k in range(edits):  # spread evenly, which leaves the shortest runs
                at = min(len(line) - 1, (k + 1) * n // (edits + 1))
                line[at : at + r.randint(0, 1)] = [word()] * r.randint(0, 1)
            lines.append(line)
    r.shuffle(lines)
    near = lambda a, b: distance(a, b) <= max(1, min(len(a), len(b)) // 20)
    want = {i for i, x in enumerate(lines) if not any(near(x, y) for y in lines[:i])}
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id bigint, text string")
    assert {x.doc_id for x in dedup_lines(docs).collect() if x.text} == want
    assert 7 <= len(want) < 60
