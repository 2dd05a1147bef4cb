"""Live forecasts and resumed ratings against a plain replay of a small made-up log with late and corrected rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from courtcast.operators import live
from courtcast.plans.live import live_forecast_record, resume_ratings
from courtcast.sources import schemas

UTC = dt.timezone.utc
FIRST = dt.date(2021, 10, 1)


def made_up_log(seed: int) -> list[dict]:
    """Two leagues of four teams over two seasons. Rows are late, repeated, corrected, tied, unscored or moved."""
    r = random.Random(seed)
    rows = []
    for n in range(90):
        league = r.choice([1, 2])
        home, away = r.sample(range(10 * league, 10 * league + 4), 2)
        day = FIRST + dt.timedelta(days=n // 3 if n < 45 else 365 + (n - 45) // 3)
        season = "2021-22" if n < 45 else "2022-23"
        for team, matchup in ((home, "AAA vs. BBB"), (away, "BBB @ AAA")):
            for _ in range(r.choice([1, 1, 1, 2, 3])):
                landed = dt.datetime.combine(day, dt.time(0), UTC) + dt.timedelta(hours=r.choice([24, 24, 30, 47, 48, 200, 700, -5]), seconds=len(rows))
                moved = day - dt.timedelta(days=r.choice([0] * 9 + [4]))
                pts = r.choice([None, 90, *range(80, 120)])
                rows.append(dict(game_id=f"{n:010d}", game_date=str(moved), season=season, league_id=league, team_id=team, matchup=matchup, pts=pts, loaded_at=landed))
    rows += [dict(x, loaded_at=x["loaded_at"] + dt.timedelta(days=20)) for x in rows[::7]]
    return rows + rows[::5]


def known_games(rows: list[dict], until) -> dict[str, dict]:
    """Valid games of the rows whose landing time passes ``until``."""
    sides: dict[str, dict] = {}
    for x in sorted(filter(lambda x: until(x["loaded_at"]), rows), key=lambda x: x["loaded_at"]):
        sides.setdefault(x["game_id"], {})[x["matchup"]] = x
    out = {}
    for game_id, found in sides.items():
        h, a = found.get("AAA vs. BBB"), found.get("BBB @ AAA")
        if h and a and h["pts"] is not None and a["pts"] is not None and h["pts"] != a["pts"]:
            out[game_id] = dict(day=dt.date.fromisoformat(h["game_date"]), league=h["league_id"], season=h["season"], home=h["team_id"], away=a["team_id"], pts=(h["pts"], a["pts"]))
    return out


def replay(games: dict[str, dict]) -> tuple[dict, dict]:
    """Ratings before each game, and each team's last one."""
    ratings, before = {}, {}
    for game_id, g in sorted(games.items(), key=lambda x: (x[1]["day"], x[0])):
        home, away = before[game_id] = ratings.get(g["home"], 1500.0), ratings.get(g["away"], 1500.0)
        expected = 1 / (1 + 10 ** ((away - home - 60) / 400))
        won = g["pts"][0] > g["pts"][1]
        lead = home + 60 - away if won else away - home - 60
        change = 20 * (abs(g["pts"][0] - g["pts"][1]) + 3) ** 0.8 / (7.5 + 0.006 * lead) * (won - expected)
        ratings[g["home"]], ratings[g["away"]] = home + change, away - change
    return before, ratings


@pytest.fixture
def landed(spark, scratch):
    def write(name: str, rows: list[dict]) -> str:
        spark.createDataFrame([tuple(x[c] for c in schemas.TEAM_LOG.fieldNames()) for x in rows], schemas.TEAM_LOG).write.parquet(f"{scratch}/{name}/team_log.parquet")
        return f"{scratch}/{name}"

    return write


def test_live_forecasts_equal_a_replay_for_each_morning(spark, scratch, landed):
    rows = made_up_log(1)
    got = {r.game_id: r for r in live_forecast_record(spark, landed("all", rows)).collect()}
    final = {i: g for i, g in known_games(rows, lambda _: True).items() if g["season"] == "2022-23"}
    assert set(got) == set(final) and len(final) > 20
    differs = 0
    for game_id, g in final.items():
        morning = dt.datetime.combine(g["day"], dt.time(0), UTC)
        known = {i: k for i, k in known_games(rows, lambda t: t < morning).items() if k["day"] < g["day"]}
        ratings = replay(known)[1]
        expected = 1 / (1 + 10 ** ((ratings.get(g["away"], 1500) - ratings.get(g["home"], 1500) - 60) / 400))
        assert got[game_id].p_live == pytest.approx(expected, abs=1e-12)
        assert got[game_id].n_known == sum(k["league"] == g["league"] for k in known.values())
        differs += abs(got[game_id].p_live - got[game_id].p_hindsight) > 1e-6
    assert differs > 5


def test_late_rows_leave_stored_forecasts_alone(spark, scratch, landed):
    rows, store = made_up_log(2), f"{scratch}/forecasts"
    half = dt.datetime(2022, 10, 12, tzinfo=UTC)
    live_forecast_record(spark, landed("early", [x for x in rows if x["loaded_at"] < half]), store)
    early = {tuple(r) for r in spark.read.schema(live.FORECAST).parquet(store).collect()}
    result = live_forecast_record(spark, landed("late", rows), store).collect()
    stored = {tuple(r) for r in spark.read.schema(live.FORECAST).parquet(store).collect()}
    assert early < stored and len(result) == len({r.game_id for r in result})
    again = live_forecast_record(spark, f"{scratch}/late", store).collect()
    assert sorted(again) == sorted(result)


def test_resumed_ratings_equal_a_full_replay(spark, scratch, landed):
    rows = made_up_log(3)
    folder = landed("all", rows)
    cuts = [dt.datetime(2021, 10, 9, tzinfo=UTC), dt.datetime(2021, 12, 1, tzinfo=UTC), dt.datetime(2022, 10, 6, 12, tzinfo=UTC), max(x["loaded_at"] for x in rows)]
    rated_in, before = {}, {}
    for batch, cut in enumerate(cuts, 1):
        games = known_games(rows, lambda t: t <= cut)
        changed = [g for i in games.keys() | before.keys() if games.get(i) != before.get(i) for g in (games.get(i), before.get(i)) if g]
        since = {g["league"]: min(c["day"] for c in changed if c["league"] == g["league"]) for g in changed}
        rated_in = {i: batch if g["league"] in since and g["day"] >= since[g["league"]] else rated_in[i] for i, g in games.items()}
        before = games
    expected = {i: (rated_in[i], *pair) for i, pair in replay(before)[0].items()}
    store = f"{scratch}/ratings"
    resume_ratings(spark, folder, store, cuts[:2]).count()  # stops after two batches
    for _ in range(2):
        got = {r.game_id: (r.rated_in, r.home_elo, r.away_elo) for r in resume_ratings(spark, folder, store, cuts).collect()}
        assert got.keys() == expected.keys() and len({v[0] for v in got.values()}) > 1
        for i, v in got.items():
            assert v == pytest.approx(expected[i], abs=1e-9)


def test_calibration_shows_a_planted_bias(spark):
    """Forecasts of 0.6: 60 wins in 100 games fit them, 90 don't. The games are made up."""
    rows = [(league, dt.date(2022, 1, 1 + i % 28), int(i < wins), 0.6) for league, wins in ((1, 60), (2, 90)) for i in range(100)]
    got = {r.league_id: r for r in live.calibration_by_month(spark.createDataFrame(rows, "league_id bigint, game_date date, home_win int, p_live double")).collect()}
    assert got[1].z == pytest.approx(0, abs=1e-9) and got[1].log_loss == pytest.approx(got[1].expected_log_loss)
    assert got[2].z == pytest.approx(30 / 24**0.5) and got[2].log_loss < got[2].expected_log_loss
    assert (got[2].n, got[2].month) == (100, dt.date(2022, 1, 1))
