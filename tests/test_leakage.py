"""The leakage audit passes honest features and catches features that read their own game or later ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from courtcast.operators import audit, frame
from courtcast.sources import schemas

D = dt.date


def four_games(spark):
    return spark.createDataFrame(
        [
            ("g11", D(2022, 1, 3), "2021-22", 1, 41, 52, 97, 88, 1),
            ("g12", D(2022, 1, 6), "2021-22", 1, 63, 41, 91, 95, 0),
            ("g13", D(2022, 1, 7), "2021-22", 1, 52, 63, 104, 99, 1),
            ("g14", D(2022, 1, 9), "2021-22", 1, 63, 52, 90, 96, 0),
        ],
        schemas.GAMES,
    )


CUTS = [D(2022, 1, 3), D(2022, 1, 6), D(2022, 1, 7), D(2022, 1, 9)]


def test_honest_features_pass(spark):
    g = four_games(spark)
    full = frame.model_frame(g)
    assert audit.leakage_audit(g, None, full, CUTS).count() == 0


def test_derived_values_of_the_last_game(spark):
    r = frame.model_frame(four_games(spark)).filter(F.col("game_id") == "g14").first()
    assert (r.home_rest_days, r.home_is_b2b, r.home_games_last_7, r.home_roll_pdiff_5, r.home_win_pct_std) == (
        2, 0.0, 2.0, -4.5, 0.0)
    assert (r.away_rest_days, r.away_is_b2b, r.away_games_last_7) == (2, 0.0, 2.0)
    assert r.away_roll_pdiff_5 == -2.0 and r.away_win_pct_std == 0.5


def test_own_result_leak_is_caught(spark):
    g = four_games(spark)
    leaky = frame.model_frame(g).withColumn(
        "home_roll_pdiff_5", (F.col("home_pts") - F.col("away_pts")).cast("double")
    )
    found = audit.leakage_audit(g, None, leaky, CUTS)
    assert {r.feature for r in found.collect()} == {"home_roll_pdiff_5"}
    assert found.select("game_id").distinct().count() == 4


def test_future_leak_is_caught(spark):
    g = four_games(spark)
    season_total = Window.partitionBy("season")
    leaky = frame.model_frame(g).withColumn("away_win_pct_std", F.avg("home_win").over(season_total))
    found = {(r.game_id, r.feature) for r in audit.leakage_audit(g, None, leaky, CUTS).collect()}
    assert ("g11", "away_win_pct_std") in found


def test_second_game_of_a_day_sees_the_flipped_first_one(spark):
    g = four_games(spark).withColumn("game_date", F.when(F.col("game_id") == "g13", D(2022, 1, 6)).otherwise(F.col("game_date")))
    found = audit.leakage_audit(g, None, frame.model_frame(g), [D(2022, 1, 6)])
    # Team 63 wins g12 in the flipped history only, and goes into g13 with another rating, form and win rate.
    by_feature = {r.feature: r for r in found.collect()}
    assert {r.game_id for r in by_feature.values()} == {"g13"}
    assert set(by_feature) == {"away_elo", "away_roll_pdiff_5", "away_roll_pdiff_10", "away_win_pct_std"}
    before, flipped = by_feature["away_elo"].full_value, by_feature["away_elo"].cut_value
    assert before < 1500 < flipped
