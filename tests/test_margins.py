"""Forecast margins against a plain least-squares solution."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtcast.plans import models


def test_margins_are_the_penalised_optimum(spark, small_dir):
    wf = models.WalkForward.shared(spark, small_dir)
    got = models.margin_forecast(spark, small_dir).toPandas().set_index("game_id")
    assert set(got.index) == {r.game_id for r in wf.logistic().select("game_id").collect()}
    assert ((got.p > 0.5) == (got.predicted > 0)).all() and ((got.margin > 0) == (got.home_win == 1)).all()
    points = wf.t.games.select("game_id", (F.col("home_pts") - F.col("away_pts")).alias("y"))
    frame = wf.frame.join(points, "game_id").toPandas()
    for _, test, train in wf.plan[-2:]:
        past, now = frame[frame.season.isin(train)], frame[frame.season == test]
        x, z = (np.ones((len(rows), 17)) for rows in (past, now))
        for i, f in enumerate(wf.features):
            median = past[f].astype(float).median()
            a, b = (rows[f].astype(float).fillna(median).fillna(0.0).to_numpy() for rows in (past, now))
            x[:, i], z[:, i] = ((v - a.mean()) / a.std() if a.std() > 0 else 0 * v for v in (a, b))
        y = past.y.to_numpy(float)
        # The intercept, the last column, has no penalty.
        w = np.linalg.lstsq(x.T @ x + np.diag([1.0] * 16 + [0.0]), x.T @ y, rcond=None)[0]
        sigma = math.sqrt(np.mean((y - x @ w) ** 2))
        own = got.loc[now.game_id]
        assert own.predicted.to_numpy() == pytest.approx(z @ w, abs=1e-5)
        assert own.sigma.to_numpy() == pytest.approx(sigma, abs=1e-6)
        assert own.p.to_numpy() == pytest.approx([0.5 * (1 + math.erf(m / sigma / math.sqrt(2))) for m in z @ w], abs=1e-6)
