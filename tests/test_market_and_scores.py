"""Bets against the market, forecast scores, folds and reliability curves on small hand-built tables."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from courtcast.operators import backtest, market

OVERLAP = "game_id string, season string, home_win int, p double, market_p_home double, " \
          "home_ml double, away_ml double, n_books long"


def test_one_winning_bet(spark):
    o = spark.createDataFrame([("g", "2023-24", 1, 0.9, 0.5, 100.0, -100.0, 1)], OVERLAP)
    s = market.bet_summary(o, 0.1).first()
    assert (s.n_games, s.n_bets, s.win_rate, s.roi) == (1, 1, 1.0, 1.0)


def test_no_edge_no_bets_and_null_rates(spark):
    o = spark.createDataFrame([("g", "2023-24", 1, 0.5, 0.5, 100.0, -100.0, 1)], OVERLAP)
    s = market.bet_summary(o, 0.05).first()
    assert (s.n_bets, s.win_rate, s.roi, s.total_profit) == (0, None, None, 0.0)


def test_edge_equal_to_threshold_is_not_a_bet(spark):
    o = spark.createDataFrame([("g", "2023-24", 1, 0.75, 0.5, 100.0, -100.0, 1)], OVERLAP)
    assert market.bet_ledger(o, 0.25).count() == 0
    assert market.bet_ledger(o, 0.2).count() == 1


def test_negative_threshold_fails():
    with pytest.raises(ValueError):
        market.bet_ledger(None, -0.01)


def test_bad_backed_price_fails_even_for_a_loss(spark):
    o = spark.createDataFrame([("g", "2023-24", 0, 0.9, 0.5, -8.0, 120.0, 1)], OVERLAP)
    with pytest.raises(PySparkException):
        market.bet_ledger(o, 0.0).collect()


def test_sweep_without_overlap_keeps_every_threshold(spark):
    o = spark.createDataFrame([], OVERLAP)
    rows = market.edge_sweep(o).orderBy("edge_threshold").collect()
    assert [r.edge_threshold for r in rows] == [0.0, 0.02, 0.05, 0.08, 0.1]
    assert all(r.n_bets == 0 and r.roi is None for r in rows)


def test_consensus_averages_rows_then_removes_margin(spark):
    quotes = spark.createDataFrame(
        [
            (12, "BookA", 1, 2, -110.0, -110.0, None),
            (12, "BookA", 1, 2, -110.0, -110.0, None),
            (12, "BookB", 2, 1, 150.0, -170.0, None),
            (12, "BookC", 1, 2, 1.91, 1.91, None),
        ],
        "game_id long, book_name string, team_id long, a_team_id long, price1 double, price2 double, "
        "quoted_at timestamp",
    )
    flags = spark.createDataFrame([(12, 1, "t"), (12, 2, "f"), (12, 1, "t")], "game_id long, team_id long, is_home string")
    r = market.consensus_odds(quotes, flags).first()
    h = (2 * 110 / 210 + 170 / 270) / 3
    a = (2 * 110 / 210 + 100 / 250) / 3
    assert r.game_id == "0000000012"
    assert r.n_books == 2
    assert r.market_p_home == pytest.approx(h / (h + a))


def test_each_task_gets_a_fixed_share_of_the_quotes(spark, monkeypatch):
    monkeypatch.setattr(market, "QUOTES_PER_TASK", 10)
    quotes = spark.range(95).selectExpr("id div 5 AS game_id", "concat('Book', id % 5) AS book_name", "1L AS team_id", "-110D AS price1", "-110D AS price2")
    flags = spark.range(19).selectExpr("id AS game_id", "1L AS team_id", "'t' AS is_home")
    odds = market.consensus_odds(quotes, flags)
    assert odds.rdd.getNumPartitions() == 10
    rows = odds.collect()
    assert len(rows) == 19 and all(r.n_books == 5 and r.market_p_home == pytest.approx(0.5) for r in rows)


def test_folds_never_train_on_the_future():
    plan = backtest.fold_plan(["2019-20", "2020-21", "2021-22", "2022-23"], 2)
    assert [(t, tr) for _, t, tr in plan] == [
        ("2021-22", ["2019-20", "2020-21"]),
        ("2022-23", ["2019-20", "2020-21", "2021-22"]),
    ]
