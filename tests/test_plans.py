"""Physical plan checks: no row-at-a-time Python, Python only where the work is serial, filters reach the scans."""

from __future__ import annotations

import re

import pytest

from courtcast.plans import evaluation, features, ingest, ratings
from courtcast.plans.inputs import Inputs

NO_PYTHON = [
    (Inputs, "games"),
    (Inputs, "players"),
    (Inputs, "odds"),
    (ingest, "validate_games"),
    (features, "feature_table"),
    (features, "player_ratings"),
    (features, "roster_features"),
    (evaluation, "time_holdout"),
    (evaluation, "base_rate_forecast"),
]

ELO_BACKED = [(ratings, "elo_pregame"), (ratings, "elo_final"), (evaluation, "fold_scores")]


def job(module, name, spark, data_dir):
    """A named job's result, or one of the tables that jobs start from."""
    return getattr(Inputs(spark, data_dir), name) if module is Inputs else getattr(module, name)(spark, data_dir)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", NO_PYTHON)
def test_native_jobs_stay_in_the_jvm(spark, small_dir, module, name):
    plan = plan_of(job(module, name, spark, small_dir))
    assert "Python" not in plan and "MapInArrow" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("module,name", ELO_BACKED)
def test_rating_replay_is_one_arrow_step_without_row_udfs(spark, small_dir, module, name):
    plan = plan_of(job(module, name, spark, small_dir))
    assert "MapInArrow" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("module,name", NO_PYTHON + ELO_BACKED)
def test_windows_are_partitioned(spark, small_dir, module, name):
    plan = plan_of(job(module, name, spark, small_dir))
    assert not re.search(r"Window \[.*?\], \[\], \[", plan)


def test_quote_filters_reach_the_scan(spark, small_dir):
    plan = plan_of(Inputs(spark, small_dir).odds)
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(price1\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(is_home,t\)", plan)
    assert "quoted_at" not in re.search(r"ReadSchema: struct<[^>]*price1[^>]*>", plan).group(0)
