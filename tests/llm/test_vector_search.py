import math

import numpy as np
from pyspark.sql import functions as F

from llm import vector_search


def test_best_vectors_match_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 300)
    monkeypatch.setattr(vector_search, "QUERY_VECTORS", 7)
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=6).round(1).tolist() for i in range(900)}
    vectors |= {i: vectors[0] for i in range(900, 1200)}  # one very common vector
    odd = [(5_000, None), (5_100, [1.0, None]), (5_200, [math.nan] * 6), (5_300, [math.inf] * 6), (None, [9.0] * 6), (1, vectors[1])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<float>").withColumn("shard", F.lit("extra"))
    found = {}
    for r in vector_search.search(rows, F.col("vec_id") % 50 == 0, k=10).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    assert set(found) == {i for i in vectors if i % 50 == 0}
    for q, got in found.items():
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        assert sorted(got) == [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert vector_search.search(rows.where("false"), F.col("vec_id") % 50 == 0).count() == 0
