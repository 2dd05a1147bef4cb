"""Walk-forward jobs that take any model, and sweeps per league."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from courtcast.operators import elo
from courtcast.plans import models, ratings
from courtcast.plans.inputs import Inputs
from courtcast.sources import storage


def test_any_base_model_is_calibrated_without_later_games(spark, small_dir):
    wf = models.WalkForward.shared(spark, small_dir)
    seen = []

    def home_rate(train):
        """Made-up model: the training home-win rate, moved a little by the day of the month."""
        rate, last = train.agg(F.avg("label"), F.max("season")).first()
        seen.append(last)
        p = F.lit(rate) + F.dayofmonth("game_date") / 1000
        return lambda rows: rows.select("game_id", "season", "home_win", "label", p.alias("p_raw"))

    out = models.calibrated_predictions(wf, home_rate)
    elo_games = wf.elo().select("game_id")
    assert out.count() == elo_games.count() == out.join(elo_games, "game_id", "left_semi").count()
    assert all(last <= train[-1] for last, (_, _, train) in zip(sorted(seen), wf.plan))
    by_season = {}
    for r in out.collect():
        assert 0 <= r.p_isotonic <= 1 and 0 <= r.p_sigmoid <= 1
        by_season.setdefault(r.season, []).append((r.p_raw, r.p_isotonic))
    for pairs in by_season.values():
        calibrated = [p for _, p in sorted(pairs)]
        assert all(b >= a - 1e-12 for a, b in zip(calibrated, calibrated[1:]))


def test_calibrated_logistic_covers_the_logistic_games(spark, small_dir):
    wf = models.WalkForward.shared(spark, small_dir)
    got = {r.game_id for r in models.calibrated_logistic_forecast(spark, small_dir).collect()}
    assert got == {r.game_id for r in wf.logistic().select("game_id").collect()}


def test_parameter_sweep_holds_the_default_ratings(spark, small_dir):
    games = Inputs(spark, small_dir).games
    rows = ratings.elo_parameter_sweep(spark, small_dir).collect()
    leagues = {r.league_id for r in rows}
    assert len(rows) == 24 * len(leagues)
    for league in sorted(leagues)[:2]:
        own = [r for r in rows if r.league_id == league]
        assert sorted(r["rank"] for r in own) == list(range(1, 25)) and len({r.n for r in own}) == 1
        ledger = elo.elo_ledger(games.where(F.col("league_id") == league))
        recent = [r.season for r in games.where(F.col("league_id") == league).select("season").distinct().orderBy(F.desc("season")).limit(3).collect()]
        brier = ledger.where(F.col("season").isin(recent)).agg(F.avg((F.col("expected") - F.col("home_win")) ** 2)).first()[0]
        (default,) = [r for r in own if (r.k, r.home_adv) == (20.0, 60.0)]
        assert default.brier == pytest.approx(brier)


def test_folds_fitted_at_once_share_one_table_and_its_statistics(spark, small_dir, monkeypatch):
    written, plain = [], storage.materialize
    monkeypatch.setattr(storage, "materialize", lambda df, session, job, *rest: written.append(job) or plain(df, session, job, *rest))
    wf = models.WalkForward(spark, small_dir)
    with ThreadPoolExecutor(4) as threads:
        found = list(threads.map(lambda _: wf.scalings, range(4)))
    some = wf.with_features(["home_elo", "away_elo"])
    assert all(f is found[0] for f in found)
    assert {t: s.stats["home_elo"] for t, s in some.scalings.items()} == {t: s.stats["home_elo"] for t, s in found[0].items()}
    assert written.count("model_frame") == 1 and written.count("feature_stats") == 1


def test_calibrated_models_of_some_features_share_the_scaling_of_all(spark, small_dir):
    wf = models.WalkForward(spark, small_dir)
    test = wf.plan[0][1]
    some = wf.with_features(["home_elo", "away_elo"])
    assert some.early_scaling(test) is wf.early_scaling(test)
    alone, n = models.scaling_of(some.holdout_rows(test)[0], some.features)
    assert n == some.early_scaling(test)[1] and alone.stats.items() <= some.early_scaling(test)[0].stats.items()
