"""Boosted trees fitted in one task or spread over several."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtcast.operators import boosting, learners


@pytest.fixture(scope="module")
def games(spark):
    r = random.Random(4)
    rows = [(i, r.gauss(0, 1), r.gauss(0, 1) if i % 5 else None) for i in range(900)]
    return spark.createDataFrame([(i, a, b, float(a + (b or 2) > r.gauss(0, 0.5))) for i, a, b in rows], "id int, a double, b double, label double")


def test_spread_rows_give_the_trees_of_one_task(spark, games, monkeypatch):
    """Without sampling, the trees don't depend on where the rows are."""
    sets = [learners.tree_inputs(games.where(F.col("id") < n), ["a", "b"], ["label"]) for n in (400, 900)]
    fit = lambda: boosting.fit(sets, trees=4, depth=3, rate=0.3, checkpoint_every=2)
    together = fit()
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 300)
    for one, spread in zip(together, fit()):
        assert (one.features == spread.features).all() and (one.thresholds == spread.thresholds).all()
        assert np.allclose(one.leaves, spread.leaves, atol=1e-5)


def test_small_folds_take_few_jobs(spark, games):
    """Many trees for several folds: the number of jobs doesn't grow with the number of trees."""
    sets = [learners.tree_inputs(games.where(F.col("id") < n), ["a", "b"], ["label"]) for n in (300, 600, 900)]
    spark.sparkContext.setJobGroup("folds", "boosted folds")
    models = learners.fit_boosted_folds(sets, maxIter=60)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("folds")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 20
    assert all(losses[-1] < losses[0] < 0.7 for losses in (m.losses(s) for m, s in zip(models, sets)))


def test_jobs_do_not_grow_with_the_trees_of_a_longer_history(spark):
    """A fold of more than a hundred thousand games still takes a few jobs, not some for every tree."""
    rows = spark.range(110_000).select((F.col("id") % 97).cast("double").alias("a"), (F.col("id") % 97 > 40).cast("double").alias("label"))
    spark.sparkContext.setJobGroup("long", "boosted history")
    learners.fit_boosted(learners.tree_inputs(rows, ["a"], ["label"]), maxIter=8)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("long")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 20
