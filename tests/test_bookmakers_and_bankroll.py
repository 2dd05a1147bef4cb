"""Scores of single bookmakers and bankrolls of sized bets, on made-up games worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest

from courtcast.operators import market

DAY = dt.date(2023, 1, 5)


def test_bookmakers_are_scored_by_their_last_quotes(spark):
    at = lambda hour, date=DAY: dt.datetime.combine(date, dt.time(hour), dt.timezone.utc)
    games = spark.createDataFrame([("0000000007", DAY, 1), ("0000000008", DAY, 0)], "game_id string, game_date date, home_win int")
    quotes = [
        # Both spellings are one book; its two rows of the last moment count alike, the earlier and the next day's one don't.
        (7, "Ace", at(1), 0.1, 0.9), (7, " ace ", at(5), 0.7, 0.4), (7, "ACE", at(5), 0.5, 0.4), (7, "ace", at(0, dt.date(2023, 1, 6)), 0.1, 0.9),
        (7, "bet", at(2), 0.8, 0.2), (8, "bet", at(2), 0.5, 0.5), (9, "bet", at(2), 0.9, 0.1),
    ]
    schema = "game_id bigint, book_name string, quoted_at timestamp, p_home_raw double, p_away_raw double"
    ace, bet = sorted(market.bookmaker_scores(games, spark.createDataFrame(quotes, schema)).collect())
    assert (ace.book, ace.n_games, bet.book, bet.n_games) == ("ace", 1, "bet", 2)
    assert (ace.mean_margin, bet.mean_margin) == (pytest.approx(0), pytest.approx(0))
    assert (ace.log_loss, ace.market_log_loss) == (pytest.approx(-math.log(0.6)), pytest.approx(-math.log(0.7)))
    assert bet.log_loss == pytest.approx(-(math.log(0.8) + math.log(0.5)) / 2)
    assert bet.brier == pytest.approx((0.04 + 0.25) / 2) and (bet["rank"], ace["rank"]) == (1, 2)


def test_bookmaker_quotes_are_dealt_by_game_once(spark, monkeypatch):
    monkeypatch.setattr(market, "QUOTES_PER_TASK", 10)
    games = spark.createDataFrame([(f"{i:010}", DAY, i % 2) for i in range(19)], "game_id string, game_date date, home_win int")
    quotes = spark.range(95).selectExpr("id div 5 AS game_id", "concat('Book', id % 5) AS book_name", "timestamp'2023-01-05 01:00:00Z' AS quoted_at", "0.5D AS p_home_raw", "0.5D AS p_away_raw")
    scores = market.bookmaker_scores(games, quotes)
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(game_id#\d+, (\d+)\)", plan) == ["10", "10"]
    assert [r.n_games for r in scores.collect()] == [19] * 5


def test_bankroll_by_hand(spark):
    days = [DAY + dt.timedelta(days=i) for i in range(4)]
    rows = [
        # Evens both ways: forecast 0.6 is a full share of 0.2. Won, then lost, then no edge.
        ("a", 1, days[0], 1, 0.6, 100.0, -100.0), ("b", 1, days[1], 0, 0.6, 100.0, -100.0), ("c", 1, days[2], 1, 0.5, -100.0, 100.0),
        # Three sure away wins would take three bankrolls; each gets a third.
        *[(f"d{i}", 1, days[3], int(i == 2), 0.0, 100.0, 200.0) for i in range(3)],
        # Another league starts afresh and loses everything, for good.
        ("e", 2, days[0], 0, 1.0, 100.0, 100.0), ("f", 2, days[1], 1, 0.75, 100.0, 100.0),
    ]
    table = spark.createDataFrame(rows, "game_id string, league_id bigint, game_date date, home_win int, p double, home_ml double, away_ml double")
    got = {(r.league_id, r.game_date): tuple(r)[2:] for r in market.kelly_bankroll(table.drop("league_id", "game_date"), table, fraction=1.0).collect()}
    last = 0.96 * (1 + 2 / 3 + 2 / 3 - 1 / 3)
    want = {
        (1, days[0]): (1, 0.2, 1.2, 0), (1, days[1]): (1, 0.2, 0.96, 0.2), (1, days[2]): (0, 0, 0.96, 0.2), (1, days[3]): (3, 1, last, 0),
        (2, days[0]): (1, 1, 0, 1), (2, days[1]): (1, 0.5, 0, 1),
    }
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row, abs=1e-12), key
    with pytest.raises(ValueError):
        market.kelly_bankroll(table, table, fraction=0)
