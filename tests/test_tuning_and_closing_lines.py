"""Rating parameters tuned on past seasons, and bets against the closing market, on hand-checked and made-up games."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from courtcast.operators import market
from courtcast.plans.ratings import tuned_seasons
from courtcast.sources import schemas

QUOTE = "game_id bigint, book_name string, quoted_at timestamp, p_home_raw double, p_away_raw double"


def test_closing_line_value_by_hand(spark):
    day = dt.date(2023, 1, 5)
    at = lambda hour, date=day: dt.datetime.combine(date, dt.time(hour), dt.timezone.utc)
    forecasts = spark.createDataFrame(
        [("0000000007", day, "2022-23", 1, 0.7), ("0000000008", day, "2022-23", 1, 0.3), ("0000000009", day, "2022-23", 0, 0.5), ("0000000010", day, "2023-24", 0, 0.9)],
        "game_id string, game_date date, season string, home_win int, p double",
    )
    quotes = spark.createDataFrame(
        [
            # Book a opens with two tied rows (mean 0.5); book b's only quote opens and closes. After the game's day nothing counts.
            (7, "a", at(1), 0.4, 0.5), (7, "a", at(1), 0.6, 0.5), (7, "a", at(5), 0.8, 0.3), (7, "b", at(3), 0.5, 0.5), (7, "a", at(1, dt.date(2023, 1, 6)), 0.1, 0.9),
            (8, "a", at(1), 0.5, 0.5), (8, "a", at(2), 0.5, 0.5),
            (9, "a", at(1), 0.5, 0.5),
        ],
        QUOTE,
    )
    got = {r.test_season: r for r in market.closing_line_report(forecasts, quotes).collect()}
    # Game 7: home at odds 2, last odds 1 / 0.65, won. Game 8: away at odds 2, lost. Game 9: no edge, no bet. Game 10: no quotes.
    assert set(got) == {"2022-23", None}
    for r in got.values():
        assert (r.n_games, r.n_bets, r.win_rate, r.roi) == (3, 2, 0.5, pytest.approx(0))
        assert (r.mean_clv, r.beat_close) == (pytest.approx(0.15), 0.5)


def plain_losses(games, k, home_adv):
    ratings, out = {}, {}
    for g in games:
        game_id, _, season, league, home, away, home_pts, away_pts, won = g
        lead = ratings.get(home, 1500) + home_adv - ratings.get(away, 1500)
        p = 1 / (1 + 10 ** (-lead / 400))
        change = k * (abs(home_pts - away_pts) + 3) ** 0.8 / (7.5 + 0.006 * (lead if won else -lead)) * (won - p)
        ratings[home], ratings[away] = ratings.get(home, 1500) + change, ratings.get(away, 1500) - change
        out.setdefault((league, season), []).append(-math.log(p if won else 1 - p))
    return out


def test_tuning_reads_past_seasons_only(spark):
    r = random.Random(4)
    games = []
    for n in range(240):
        home, away = r.sample(range(5), 2)
        year = 2015 + n // 40
        # In early seasons the teams differ much in strength; later ones are a matter of luck.
        edge = 30 * (home - away) if year < 2018 else 0
        points = [100 + edge + r.randint(1, 9), 100 - r.randint(0, 9)] if r.random() < 0.5 + edge / 200 else [90, 100 + abs(edge)]
        games.append((f"{n:010d}", dt.date(year, 11, 1) + dt.timedelta(days=n % 40), f"{year}-{year % 100 + 1}", 1, home, away, *points, int(points[0] > points[1])))
    games += [(f"x{n}", dt.date(2015 + n, 1, 1), f"201{n}", 2, 8, 9, 100, 90, 1) for n in range(3)]
    ks, bonuses = [5, 20, 40], [0, 60]
    losses = {(k, h): plain_losses(games, k, h) for k in ks for h in bonuses}
    mean = lambda values: sum(values) / len(values)
    expected, seasons = {}, sorted({g[2] for g in games if g[3] == 1})
    for i, season in enumerate(seasons[3:], 3):
        past = {pair: mean([x for s in seasons[i - 3 : i] for x in found[1, s]]) for pair, found in losses.items()}
        pair = min(past, key=lambda p: (past[p], p))
        expected[season] = (1, *pair, past[pair], 40, mean(losses[pair][1, season]), mean(losses[20, 60][1, season]))
    got = {x.test_season: (x.league_id, x.k, x.home_adv, x.tuning_log_loss, x.n, x.log_loss, x.default_log_loss) for x in tuned_seasons(spark.createDataFrame(games, schemas.GAMES), ks, bonuses).collect()}
    assert got.keys() == expected.keys() and len({v[1:3] for v in got.values()}) > 1
    for season, row in got.items():
        assert row == pytest.approx(expected[season], abs=1e-12)
