"""Approximate quantile jobs checked by brute force: returned values stay within their stated rank error."""

from __future__ import annotations

import bisect

from courtcast.plans import evaluation, models
from courtcast.plans.inputs import Inputs


def rank_range(sorted_vals, v):
    """1-based ranks the value ``v`` occupies in ``sorted_vals``."""
    return bisect.bisect_left(sorted_vals, v) + 1, bisect.bisect_right(sorted_vals, v)


def within(sorted_vals, v, target_rank, slack):
    lo, hi = rank_range(sorted_vals, v)
    return hi >= target_rank - slack and lo <= target_rank + slack


def test_approx_medians_within_rank_error(spark, small_dir):
    wf = models.WalkForward.shared(spark, small_dir)
    approx = {(r.test_season, r.feature): r for r in models.approx_feature_medians(spark, small_dir).collect()}
    frame = wf.frame.toPandas()
    for _, test, train in wf.plan:
        rows = frame[frame["season"].isin(train)]
        for f in wf.features:
            vals = sorted(float(x) for x in rows[f].dropna())
            r = approx[(test, f)]
            assert r.n_values == len(vals)
            if not vals:
                assert r.median is None
                continue
            assert r.median in vals
            assert within(vals, r.median, (len(vals) + 1) / 2, 0.01 * len(vals) + 1)


def test_approx_reliability_edges_and_exact_bins(spark, small_dir):
    preds = Inputs(spark, small_dir).elo_forecast().select("p", "home_win").toPandas()
    ps = sorted(preds["p"])
    n = len(ps)
    rows = sorted(evaluation.approx_reliability(spark, small_dir).collect(), key=lambda r: r.bin)
    inner = [r.upper for r in rows if r.upper is not None]
    inner = sorted(set(inner))
    for i, e in enumerate(inner, start=1):
        assert e in ps
        assert within(ps, e, 1 + (n - 1) * i / 10, 0.01 * n + 1)
    assert sum(r.n for r in rows) == n
    for r in rows:
        members = preds[[sum(e < p for e in inner) == r.bin for p in preds["p"]]]
        assert len(members) == r.n
        assert abs(members["p"].mean() - r.mean_p) < 1e-12
        assert abs(members["home_win"].mean() - r.observed) < 1e-12
