"""Point-in-time team features, ratings and roster strength on small hand-built seasons."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtcast.operators import elo, features, roster
from courtcast.sources import schemas

D = dt.date


def games_df(spark, rows):
    return spark.createDataFrame(rows, schemas.GAMES)


def three_games(spark, second_day=D(2021, 11, 5)):
    return games_df(
        spark,
        [
            ("a1", D(2021, 11, 2), "2021-22", 1, 7, 8, 101, 96, 1),
            ("a2", second_day, "2021-22", 1, 9, 7, 94, 99, 0),
            ("a3", D(2021, 11, 9), "2021-22", 1, 8, 7, 110, 98, 1),
        ],
    )


def team7(spark, games):
    f = features.team_form(features.team_long(games))
    rows = f.filter(F.col("team_id") == 7).orderBy("game_date", "game_id").collect()
    return [(r.rest_days, r.is_b2b, r.games_last_7, r.roll_pdiff_5, r.win_pct_std) for r in rows]


def test_rest_and_form_going_into_each_game(spark):
    assert team7(spark, three_games(spark)) == [
        (None, None, 0.0, None, None),
        (3, 0.0, 1.0, 5.0, 1.0),
        (4, 0.0, 2.0, 5.0, 1.0),
    ]


def test_back_to_back(spark):
    got = team7(spark, three_games(spark, D(2021, 11, 3)))
    assert got[1][:2] == (1, 1.0)


def test_seven_day_window_edges_and_same_day(spark):
    rows = [
        ("g1", D(2024, 1, 1), "2023-24", 1, 10, 20, 100, 90, 1),
        ("g2", D(2024, 1, 8), "2023-24", 1, 10, 20, 100, 90, 1),
        ("g3", D(2024, 1, 16), "2023-24", 1, 10, 20, 100, 90, 1),
        ("g4", D(2024, 1, 16), "2023-24", 1, 10, 20, 100, 90, 1),
    ]
    f = features.team_form(features.team_long(games_df(spark, rows)))
    got = {r.game_id: r for r in f.filter(F.col("team_id") == 10).collect()}
    assert got["g2"].games_last_7 == 1.0, "a game exactly seven days earlier counts"
    assert got["g3"].games_last_7 == 0.0, "eight days earlier does not"
    assert got["g4"].games_last_7 == 0.0, "same-day games never count"
    assert got["g4"].rest_days == 0 and got["g4"].roll_pdiff_5 == 10.0


def test_features_reset_each_season(spark):
    rows = [
        ("a", D(2023, 4, 1), "2022-23", 1, 10, 20, 100, 90, 1),
        ("b", D(2023, 10, 25), "2023-24", 1, 10, 20, 100, 90, 1),
    ]
    f = features.team_form(features.team_long(games_df(spark, rows)))
    b = f.filter((F.col("team_id") == 10) & (F.col("game_id") == "b")).first()
    assert b.rest_days is None and b.win_pct_std is None and b.games_last_7 == 0.0


def test_win_loss_elo_one_loss_costs_ten_points(spark):
    g = spark.createDataFrame(
        [("x", D(2021, 12, 5), "2021-22", 1, 4, 5, 0), ("y", D(2021, 12, 8), "2021-22", 1, 5, 6, 1)],
        "game_id string, game_date date, season string, league_id long, home_team_id long, "
        "away_team_id long, home_win int",
    )
    led = {r.game_id: r for r in elo.elo_ledger(g, home_adv=0.0, use_mov=False).collect()}
    assert (led["x"].home_elo_post, led["x"].away_elo_post) == (1490.0, 1510.0)
    assert (led["y"].home_elo, led["y"].away_elo) == (1510.0, 1500.0)


def test_margin_weighted_first_game(spark):
    led = elo.elo_ledger(three_games(spark)).filter(F.col("game_id") == "a1").first()
    assert led.expected == pytest.approx(0.585499, abs=1e-6)
    assert led.multiplier == pytest.approx(0.671505, abs=1e-6)
    assert led.change == pytest.approx(5.566797, abs=1e-6)


def test_ratings_are_zero_sum_and_order_free(spark):
    g = three_games(spark)
    a = elo.elo_ledger(g.repartition(3)).orderBy("game_id").collect()
    b = elo.elo_ledger(g.orderBy(F.desc("game_id")).coalesce(1)).orderBy("game_id").collect()
    assert [r.home_elo_post for r in a] == [r.home_elo_post for r in b]
    final = elo.final_ratings(elo.elo_ledger(g)).agg(F.avg("elo")).first()[0]
    assert final == pytest.approx(1500.0)


def test_roster_strength_needs_five_earlier_ratings(spark):
    rows = []
    for i in range(7):
        d = D(2021, 11, 20) + dt.timedelta(days=3 * i)
        rows.append((f"r{i}", d, "2021-22", 1, 21, 501, "long reserve", 28.0, 4, 2, 1, 8.0))
        rows.append((f"r{i}", d, "2021-22", 1, 34, 502, "short starter", 33.0, 9, 5, 3, -3.0))
    ps = spark.createDataFrame(rows, schemas.PLAYER_STATS)
    ratings = roster.player_ratings(ps)
    rated = ratings.filter(F.col("rating").isNotNull()).agg(F.min("game_id")).first()[0]
    assert rated == "r5"
    lineups = roster.lineup_strength(ratings)
    cur = {r.team_id: r.lineup_strength for r in roster.current_roster(lineups).collect()}
    assert cur == {21: 8.0, 34: -3.0}
