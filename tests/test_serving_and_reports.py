"""Serving snapshots, pairings and season reports, worked out by hand for five made-up games."""

from __future__ import annotations

import datetime as dt

import pytest

from courtcast.operators import features, reports, roster, serving
from courtcast.sources import schemas

D = dt.date


@pytest.fixture(scope="module")
def games(spark):
    return spark.createDataFrame(
        [
            ("m1", D(2022, 3, 1), "2021-22", 1, 11, 12, 100, 80, 1),
            ("m2", D(2022, 3, 4), "2021-22", 1, 12, 11, 90, 96, 0),
            ("m3", D(2022, 11, 2), "2022-23", 1, 11, 13, 70, 80, 0),
            ("m4", D(2022, 11, 5), "2022-23", 1, 13, 11, 101, 99, 1),
            ("m5", D(2022, 11, 9), "2022-23", 1, 11, 13, 88, 82, 1),
        ],
        schemas.GAMES,
    )


@pytest.fixture(scope="module")
def graded(spark, games):
    predictions = spark.createDataFrame([("m3", "2022-23", 0, 0.8), ("m4", "2022-23", 1, 0.7), ("m5", "2022-23", 1, 0.5)], "game_id string, season string, home_win int, p double")
    names = spark.createDataFrame([(11, 1, "Larks", "LAR"), (13, 1, None, "OWL")], "team_id bigint, league_id bigint, full_name string, abbreviation string")
    return reports.grade_predictions(predictions, games, names).cache()


def states(spark, games, **options):
    final = spark.createDataFrame([(11, 1510.0), (12, 1480.0), (13, 1510.0)], "team_id bigint, elo double")
    return serving.team_states(features.team_long(games), final, **options)


def test_team_states_with_and_without_season_reset(spark, games):
    running = {r.team_id: r for r in states(spark, games).collect()}
    season = {r.team_id: r for r in states(spark, games, within_season=True).collect()}
    # Team 11's margins: 20, 6 | -10, -2, 6.
    assert running[11].roll_pdiff_5 == 4 and season[11].roll_pdiff_5 == -2
    for found in (running, season):
        assert (found[11].elo, found[11].win_pct_std, found[11].season, found[11].last_game_date) == (1510, pytest.approx(1 / 3), "2022-23", D(2022, 11, 9))
        assert (found[12].roll_pdiff_10, found[12].win_pct_std, found[12].season) == (-13, 0, "2021-22")


def test_pairings_get_features_or_a_reason(spark, games):
    asked = spark.createDataFrame([(1, 11, 13, 1, None), (2, 11, 11, 2, 2), (3, 11, 99, 2, 2)], "pairing_id bigint, home_team_id bigint, away_team_id bigint, home_rest_days int, away_rest_days int")
    lineups = spark.createDataFrame([(11, 3.5)], "team_id bigint, lineup_strength double")
    found = serving.matchup_features(asked, states(spark, games), lineups)
    rows = {r.pairing_id: r for r in found.collect()}
    good = rows[1]
    assert (good.reason, good.home_is_b2b, good.away_rest_days, good.away_is_b2b, good.home_games_last_7) == (None, 1, 2, 0, 3)
    assert (good.home_roster_strength, good.away_roster_strength, good.away_roll_pdiff_5) == (3.5, None, 2)
    assert (rows[2].reason, rows[3].reason, rows[2].home_elo, rows[3].home_elo) == ("same_team", "unknown_team", None, None)
    p = {r.pairing_id: r.p_elo for r in serving.matchup_elo(found).collect()}
    assert p == {1: pytest.approx(0.585499, abs=1e-6), 2: None, 3: None}


def test_strict_roster_strength_ignores_who_played_in_the_game(spark, games):
    lineups = spark.createDataFrame([(11, "m3", D(2022, 11, 2), "2022-23", 2.0), (11, "m5", D(2022, 11, 9), "2022-23", 9.0)], "team_id bigint, game_id string, game_date date, season string, lineup_strength double")
    usual = {r.game_id: r for r in roster.roster_features(games, lineups).collect()}
    strict = {r.game_id: r for r in roster.roster_features(games, lineups, strict=True).collect()}
    # Nobody rated played for team 11 in m4.
    assert (usual["m4"].away_roster_strength, strict["m4"].away_roster_strength) == (None, 2)
    assert usual["m5"].home_roster_strength == strict["m5"].home_roster_strength == 2
    assert strict["m3"].home_roster_strength is None and strict["m5"].away_roster_strength is None


def test_graded_games_and_the_season_card(graded):
    rows = {r.game_id: r for r in graded.collect()}
    assert (rows["m3"].home, rows["m3"].away, rows["m3"].correct, rows["m3"].confidence) == ("Larks", "13", 0, pytest.approx(0.6))
    assert (rows["m5"].pred_home_win, rows["m5"].correct, rows["m5"].confidence) == (1, 1, 0)
    card = reports.season_report_card(graded).first()
    assert (card.games, card.accuracy, card.n_confident, card.confident_accuracy) == (3, pytest.approx(2 / 3), 2, 0.5)


def test_receipts_hits_and_misses_are_in_order(graded):
    receipts = sorted(reports.game_receipts(graded).collect(), key=lambda r: r.rank)
    assert [(r.game_id, r.result, r.actual, r.mark) for r in receipts][:2] == [("m3", "Larks 70–80 13", "Away won", "✗"), ("m4", "13 101–99 Larks", "Home won", "✓")]
    assert [r.game_id for r in reports.confident_hits(graded).collect()] == ["m4"]
    assert [(r.game_id, r.surprise) for r in sorted(reports.worst_misses(graded, 2).collect(), key=lambda r: r.rank)] == [("m3", 0.8), ("m5", 0.5)]


def test_horizon_teams_and_calendar(spark, games):
    horizon = reports.data_horizon(games).first()
    assert (horizon.last_date, horizon.last_season, horizon.seasons, horizon.n_games) == (D(2022, 11, 9), "2022-23", ["2021-22", "2022-23"], 5)
    names = spark.createDataFrame([(11, 1, "Larks", "LAR"), (12, 1, "Crows", "CRO")], "team_id bigint, league_id bigint, full_name string, abbreviation string")
    assert [(r["rank"], r.name) for r in reports.active_teams(games, names).orderBy("rank").collect()] == [(1, "13"), (2, "Larks")]
    calendar = {r.season: r for r in reports.season_calendar(spark, games, 2020, 2022).collect()}
    assert {s: (r.disrupted, r.n_games) for s, r in calendar.items()} == {"2020-21": (True, 0), "2021-22": (False, 2), "2022-23": (False, 3)}
