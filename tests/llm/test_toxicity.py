import random

import numpy as np
from pyspark.sql import functions as F

from llm import toxicity
from llm_texts import prose


def made_up(n, seed):
    """Texts of invented words; every fifth holds some of five invented slurs, half of those are labelled."""
    r, rows = random.Random(seed), []
    for i in range(n):
        words, toxic = prose(seed * 10_000 + i, r.randint(5, 80)), i % 5 == 0
        if toxic:
            words += r.choices(["grobnik", "grobnika", "vlarpo", "vlarpest", "zzumble"], k=3)
        r.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_up(800, 1)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 2] + [(1, None), (None, 1), (5, 1)], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels)
    test = made_up(400, 2)
    scores = toxicity.score_texts(model, [t for _, t, _ in test])
    y = np.array([y for _, _, y in test])
    assert scores[y == 1].min() > 0.3 > scores[y == 0].max()


def test_odd_texts_and_tables(spark, documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (7, 0)], "doc_id bigint, toxic int")
    for docs, given in ((documents, labels), (no_documents, labels), (documents, labels.where("false"))):
        model = toxicity.train(docs, given)
        scores = [r.s for r in documents.select(toxicity.toxicity(F.col("text"), model).alias("s")).collect()]
        assert len(scores) == documents.count() and all(0 <= s <= 1 for s in scores)


def test_the_risk_stays_useful_with_hidden_toxic_texts():
    known = {}
    toxic = [toxicity.text_features(f"vlarpo {' '.join(prose(i, 9))}", known) for i in range(60)]
    clean = [toxicity.text_features(" ".join(prose(i + 500, 9)), known) for i in range(200)]
    model = toxicity.fit(toxic[:30], clean + toxic[30:], prior=0.13)
    assert toxicity.score_texts(model, ["a vlarpo b"])[0] > 0.5 > toxicity.score_texts(model, ["a b", ""]).max()


def test_one_chance_word_in_a_long_text_says_little():
    toxic = [toxicity.text_features(f"vlarpo {' '.join(prose(i, 9))}", {}) for i in range(60)]
    clean = [toxicity.text_features(" ".join(prose(i + 500, 9)), {}) for i in range(200)]
    model = toxicity.fit(toxic, clean, prior=0.2)
    short, long = toxicity.score_texts(model, ["vlarpo a b", "vlarpo " + " ".join(prose(9_999, 2_000))])
    assert short > 0.5 and long < 0.3
