"""Every stage of the corpus pipeline, and the whole run, on small made-up tables with odd rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from llm_texts import CLASHING, prose

STAGES = dict(corpus_pipeline.STAGES)
ITEM = " ".join(prose(91, 30))


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    """Odd documents, labelled ones of which a sixth use rude (made-up) words, and one with a benchmark item."""
    r = random.Random(6)
    rude = ["grobnik", "vlurk", "snazzog"]
    labelled = [(1000 + i, " ".join(prose(200 + i, 40) + (r.sample(rude, 2) * 4 if i % 6 == 0 else [])), i % 6 == 0) for i in range(240)]
    more = [(d, t) for d, t, _ in labelled] + [(2000, f"{' '.join(prose(92, 50))} {ITEM} {' '.join(prose(93, 50))}")]
    more = spark.createDataFrame(more, "doc_id bigint, text string").withColumns({c: F.lit("extra") for c in CLASHING})
    docs = documents.union(more).withColumn("n_chars", F.length("text").cast("bigint"))
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(d, 1, int(toxic)) for d, _, toxic in labelled] + [(None, 1, 1), (1, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def corpus(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def counted(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("name", ["toxicity", "line dedup", "simhash near-dedup", "benchmark decontamination"])
def test_filtering_stages_keep_the_columns(spark, corpus, folder, name):
    out = STAGES[name](spark, corpus, folder)
    assert out.dtypes == corpus.dtypes
    if name != "line dedup":
        assert counted(out) <= counted(corpus)
    assert STAGES[name](spark, corpus.where("doc_id >= 1000"), folder).count() > 0
    if name != "toxicity":
        assert STAGES[name](spark, corpus.where("false"), folder).count() == 0


def test_what_each_stage_removes(spark, corpus, folder):
    ids = lambda name: Counter(r.doc_id for r in STAGES[name](spark, corpus, folder).select("doc_id").collect())
    every = Counter(r.doc_id for r in corpus.select("doc_id").collect())
    assert every - ids("benchmark decontamination") == Counter([2000])
    gone = set(every - ids("toxicity"))
    assert gone and all(1000 <= d < 1240 and (d - 1000) % 6 == 0 for d in gone)
    # Documents 3 and 11 copy document 1, document 2 nearly does; the rows without words are one group.
    left = ids("simhash near-dedup")
    assert left[1] == 1 and not left[2] and not left[3] and not left[11]
    assert sum(left[d] for d in (None, 4, 5, 6)) in (1, 2)
    kept = {r.doc_id: r for r in STAGES["line dedup"](spark, corpus, folder).where("doc_id = 12").collect()}
    assert kept[12].text == "same line here again now\nsecond line of the text\n" and kept[12].n_chars == len(kept[12].text)


def test_the_whole_run_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    packed = {p.doc_id for p in pieces}
    assert 1 in packed and 2000 not in packed and 3 not in packed
    for doc in packed - {None, 10}:
        own = sorted((p.start, p.length) for p in pieces if p.doc_id == doc)
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))
