"""Properties of the fitted learners: optimality, monotone calibration and additive attributions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtcast.operators import explain, learners


@pytest.fixture(scope="module")
def toy(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        a, b, c = rng.gauss(0, 1), rng.gauss(0, 1), rng.random()
        y = 1 if a + 0.5 * b + rng.gauss(0, 0.7) > 0 else 0
        rows.append((f"g{i}", a, b if i % 7 else None, c, y))
    return spark.createDataFrame(rows, "game_id string, a double, b double, c double, home_win int")


FEATS = ["a", "b", "c"]


def test_logistic_fit_is_the_penalised_optimum(spark, toy):
    df = learners.labelled(toy.fillna(0.0, ["b"]))
    fit_in = learners.scaled_inputs(df, learners.Scaling({f: (0.0, 0.0, 1.0) for f in FEATS}), FEATS, ["label"])
    n = df.count()
    model = learners.fit_logistic(fit_in, n)
    pdf = df.toPandas()
    x = pdf[FEATS].to_numpy()
    w = model.coefficients.toArray()
    p = 1 / (1 + np.exp(-(x @ w + model.intercept)))
    grad_w = x.T @ (p - pdf["label"].to_numpy()) + w
    grad_b = float(np.sum(p - pdf["label"].to_numpy()))
    assert np.max(np.abs(grad_w)) < 1e-3 and abs(grad_b) < 1e-3


def test_isotonic_map_is_monotone(spark, toy):
    cal = toy.select(F.col("a").alias("p_raw"), F.col("home_win").cast("double").alias("label"))
    cal = cal.withColumn("p_raw", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("p_raw"))))
    iso = learners.fit_isotonic(cal)
    out = iso.transform(cal).orderBy("p_raw").select("p_cal").collect()
    vals = [r.p_cal for r in out]
    assert all(x <= y + 1e-12 for x, y in zip(vals, vals[1:]))
    assert 0.0 <= min(vals) and max(vals) <= 1.0


def test_attributions_add_up_to_the_margin(spark, toy, scratch):
    df = learners.labelled(toy)
    inputs = learners.tree_inputs(df, FEATS, ["game_id", "label"])
    model = learners.fit_boosted(inputs, maxIter=6, maxDepth=3, checkpointInterval=-1)
    path = f"{scratch}/gbt"
    model.write().save(path)
    trees, weights = explain.read_trees(spark, path)
    leaves, base = explain.compile_model(trees, weights)
    scored = model.transform(inputs)
    margin = F.lit(explain.LOG_ODDS_SCALE) * learners.vector_to_array("rawPrediction").getItem(1)
    games = scored.select("game_id", margin.alias("margin"), *FEATS)
    attr = explain.explain_games(games, FEATS, spark.sparkContext.broadcast(leaves), base)
    per_game = attr.groupBy("game_id").agg(
        (F.sum("value") + F.first("base_value")).alias("total"), F.first("margin").alias("margin"),
        F.count(F.lit(1)).alias("n"),
    ).collect()
    assert len(per_game) == 300
    assert all(r.n == 3 and abs(r.total - r.margin) < 1e-6 for r in per_game)
    prob = scored.select(learners.positive_probability(scored).alias("p"), margin.alias("m")).collect()
    assert all(abs(r.p - 1 / (1 + np.exp(-r.m))) < 1e-9 for r in prob)


def test_exact_medians_match_brute_force(spark):
    import statistics

    rng = random.Random(9)
    groups = {
        "even": [1.0, 2.0, 3.0, 10.0],
        "odd_ties": [5.0, 5.0, 5.0, 1.0, 9.0],
        "single": [7.5],
        "skewed": [0.0] * 50 + [1e9] + [rng.random() for _ in range(25)],
        "wide": [rng.gauss(0, 1) * 10 ** rng.randint(0, 6) for _ in range(301)],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    counts = spark.createDataFrame(rows, "g string, value double").groupBy("g", "value").agg(
        F.count(F.lit(1)).alias("c")
    )
    got = {r.g: r.median for r in learners.exact_medians(counts, ["g"], bins=16).collect()}
    for g, vs in groups.items():
        assert got[g] == pytest.approx(statistics.median(vs), rel=1e-12, abs=1e-12), g


def test_median_narrows_crowded_bins(spark):
    """Values over many orders of magnitude: each cut leaves nearly all of them in the lowest bin."""
    values = {"far": [10.0 ** (3 * i) for i in range(-15, 10)], "widest": [-1.7e308, *range(60), 1.7e308], "ties": [2.0] * 40 + [1e300]}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs]
    counts = spark.createDataFrame(rows, "g string, value double").groupBy("g", "value").agg(F.count(F.lit(1)).alias("c"))
    got = {r.g: r.median for r in learners.exact_medians(counts, ["g"], bins=64, crowd=15).collect()}
    for g, vs in values.items():
        assert got[g] == pytest.approx(float(np.median(vs)), rel=1e-12), g


def test_medians_send_no_values_to_other_tasks(spark):
    """Before the middle bins are known, only counts of bins are shuffled, not the values themselves."""
    parts = spark.range(1000).selectExpr("id % 3 as g", "0L as before", "333L as m", "cast(id as double) as value", "1L as c")
    plan = learners._middle_bins(parts, ["g"], 16)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 2
