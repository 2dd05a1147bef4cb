"""Laws that tie the price, rating and scoring formulas together, checked over whole ranges of values."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from courtcast.functions import odds, ratings, scoring
from courtcast.operators.elo import game_update, margin_multiplier


@pytest.fixture(scope="module")
def price_ladder(spark):
    """Every whole price from 100 to 3,000 on both sides, with its probability and payout."""
    steps = spark.range(100, 3001).select(F.explode(F.array(F.col("id") * 1.0, F.col("id") * -1.0)).alias("price"))
    return steps.select("price", odds.implied_probability("price").alias("p"), odds.winning_profit("price").alias("profit")).toPandas()


def test_a_bet_at_its_implied_probability_breaks_even(price_ladder):
    expected_return = price_ladder.p * price_ladder.profit - (1 - price_ladder.p)
    assert expected_return.abs().max() < 1e-12


def test_longer_odds_pay_more_and_win_less_often(price_ladder):
    by_payout = price_ladder.sort_values("profit")
    assert by_payout.p.is_monotonic_decreasing and by_payout.p.between(0, 1, inclusive="neither").all()
    at = by_payout.set_index("price")
    assert (at.p[300], at.profit[300], at.p[-900], at.profit[-900]) == pytest.approx((1 / 4, 3, 9 / 10, 1 / 9))


def test_consensus_lines_are_valid_prices_of_their_probability(spark):
    p = spark.range(1, 1000).select((F.col("id") / 1000).alias("p"))
    lines = p.select("p", odds.american_line("p").alias("line"))
    off = (F.abs(odds.implied_probability("line") - F.col("p")) > 1e-12) | ~odds.valid_price("line") | ((F.col("line") < 0) != (F.col("p") > 0.5))
    # Level odds may come out a rounding error below 100, so that row is looked at alone.
    assert lines.where(F.col("p") != 0.5).where(off).count() == 0
    assert lines.where(F.col("p") == 0.5).first().line == 100


def test_removing_the_margin_keeps_the_ratio_of_both_sides(spark):
    sides = spark.createDataFrame([(0.55, 0.5), (0.8, 0.3), (0.21, 0.84)], "h double, a double")
    for r in sides.select("*", odds.fair_probability("h", "a").alias("home"), odds.fair_probability("a", "h").alias("away")).collect():
        assert r.home + r.away == pytest.approx(1) and r.home / r.away == pytest.approx(r.h / r.a)


def test_broken_prices_are_left_out_or_stop_the_job(spark):
    feed = spark.createDataFrame([(x,) for x in (None, 0.0, 2.35, -99.5, 99.0, 100.0, -100.0, 1250.0)], "price double")
    assert {r.price for r in feed.where(odds.valid_price("price")).collect()} == {100.0, -100.0, 1250.0}
    for wrong in (odds.winning_profit(F.lit(42.0)), odds.american_line(F.lit(0.0)), odds.american_line(F.lit(1.2))):
        with pytest.raises(PySparkException):
            spark.range(1).select(wrong).collect()


def test_rating_points_are_log_odds(spark):
    leads = spark.range(-12, 13).select((F.col("id") * 50.0).alias("lead"))
    for r in leads.select("lead", ratings.expected_home(F.col("lead") + 1480, F.lit(1480.0)).alias("p")).collect():
        assert 400 * math.log10(r.p / (1 - r.p)) == pytest.approx(r.lead + 60)
        # The replay and the column expression agree.
        assert game_update(r.lead + 1480, 1480.0, 1, None, None)[:2] == (pytest.approx(r.p), 1.0)


def test_first_game_of_two_new_teams():
    assert game_update(1500, 1500, 1, 120, 105) == pytest.approx((0.585499, 1.284681, 10.650043), abs=1e-6)


def test_clear_and_surprising_wins_count_more():
    by_margin = [margin_multiplier(m, 40) for m in range(1, 60)]
    by_lead = [margin_multiplier(12, lead) for lead in range(-900, 900, 25)]
    assert by_margin == sorted(by_margin) and by_lead == sorted(by_lead, reverse=True)
    assert {margin_multiplier(m, 500) for m in (None, 0, -3)} == {1.0}
    with pytest.raises(ValueError):
        margin_multiplier(12, -1400)


def test_calibrated_forecasts_expect_their_entropy(spark):
    p = spark.range(0, 101).select((F.col("id") / 100).alias("p"))
    loss = F.col("p") * scoring.log_loss_term(F.lit(1), "p") + (1 - F.col("p")) * scoring.log_loss_term(F.lit(0), "p")
    gap = p.select(F.max(F.abs(loss - scoring.entropy(F.col("p"))))).first()[0]
    assert gap < 1e-12  # also at 0 and 1, where an unclipped logarithm would be infinite


def test_game_ids_are_padded_but_never_cut(spark):
    ids = spark.createDataFrame([(7,), (2_100_400_913,), (98_765_432_109,)], "id bigint").select(odds.padded_game_id("id").alias("id"))
    assert [r.id for r in ids.collect()] == ["0000000007", "2100400913", "98765432109"]
