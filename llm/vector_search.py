"""Exact search for the vectors with the highest inner products, block by block.

Candidates are dealt to shards of bounded size. In a shard they are ordered so that
neighbours resemble each other and cut into blocks. Each block keeps the largest and smallest
value of every component, which bound the score that any of its vectors can reach for a
query. A query visits blocks by falling bound, scores their vectors in full, and stops at the
first bound below its k-th best score. The shards' results are merged by rank.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.shipping import ship_by_value
from llm.tables import written

ship_by_value(__name__)

SHARD_VECTORS = 8_192
QUERY_VECTORS = 2_048
BLOCK_VECTORS = 64
#: Blocks that a query scores at once.
STEP = 4
EXACT_IN_DOUBLE = float(1 << 53)


def scaled(vector: Column, scale: int) -> Column:
    """Components as floor(scale * x), or null if the vector or a component is null or not finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; a shorter vector is filled with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def best_matches(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The ``k`` best (query id, id, score) of each query, without the query's own id."""
    largest = float(max(np.abs(queries.astype(float)).max(initial=0), 1)) * float(max(np.abs(vectors.astype(float)).max(initial=0), 1))
    if largest * vectors.shape[1] < EXACT_IN_DOUBLE:  # sums stay exact, and floating point is much faster
        queries, vectors = queries.astype(float), vectors.astype(float)
    order = np.lexsort((ids, vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)], np.abs(vectors).argmax(axis=1))) if vectors.shape[1] else np.argsort(ids)
    vectors, ids = vectors[order], ids[order]
    starts = np.arange(0, len(ids), BLOCK_VECTORS)
    high, low = np.maximum.reduceat(vectors, starts, axis=0), np.minimum.reduceat(vectors, starts, axis=0)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    out = []
    for q, own, bound in zip(queries, query_ids, bounds):
        visit = np.argsort(-bound, kind="stable")
        best_ids, best = np.array([], np.int64), np.array([], vectors.dtype)
        for at in range(0, len(visit), STEP):
            if len(best) == k and bound[visit[at]] < best[-1]:
                break
            rows = (starts[visit[at : at + STEP], None] + np.arange(BLOCK_VECTORS)).ravel()
            rows = rows[rows < len(ids)]
            rows = rows[ids[rows] != own]
            best_ids, best = np.concatenate([best_ids, ids[rows]]), np.concatenate([best, vectors[rows] @ q])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        out += [(int(own), int(i), int(s)) for i, s in zip(best_ids, best)]
    return out


def search(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` nearest vectors of each query by inner product.

    ``vectors`` has vec_id (bigint) and embedding; ``is_query`` marks the queries among its rows. Scores are
    integer inner products of floor(scale * x). Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller vec_id. Null vectors, those with null or non-finite components and null ids take
    no part. If an id occurs more than once, its smallest vector stands for it. Vectors of
    unequal length are filled with zeros.
    """
    known = vectors.select("vec_id", is_query.alias("is_query"), scaled(F.col("embedding"), scale).alias("vector"))
    known = known.where("vec_id is not null and vector is not null")
    known = written(known.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query")), "vector-search")
    total, asked = known.agg(F.count("*"), F.count_if("is_query")).first()
    shards, parts = max(1, -(-total // SHARD_VECTORS)), max(1, -(-asked // QUERY_VECTORS))
    deal = lambda n, name: F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(n)).cast("int").alias(name)
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    rows = known.select("vec_id", "vector", deal(shards, "shard"), every(parts, "part"))
    queries = known.where("is_query").select("vec_id", "vector", deal(parts, "part"), every(shards, "shard"))

    def match(candidates: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(asking):
            width = max(map(len, [*candidates["vector"], *asking["vector"]]))
            out = best_matches(_matrix(asking["vector"], width), asking["vec_id"].to_numpy(), _matrix(candidates["vector"], width), candidates["vec_id"].to_numpy(), k)
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"], dtype="int64")

    cells = rows.groupBy("shard", "part").cogroup(queries.groupBy("shard", "part"))
    found = cells.applyInPandas(match, "query_id bigint, vec_id bigint, score bigint")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
