"""Evaluation jobs that need no fitted model: folds, baselines, Elo scores, reports and market tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import backtest, market, metrics, reports
from courtcast.plans.inputs import Inputs


def score_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores per model of the Elo and base-rate walk-forward forecasts."""
    t = Inputs(spark, data_dir)
    preds = t.elo_forecast().unionByName(backtest.base_rate_forecast(t.games, t.folds()))
    return metrics.score_forecasts(preds)


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo forecasts next to a coin flip and the held-out home-win rate."""
    return metrics.baseline_scores(Inputs(spark, data_dir).elo_forecast())


def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-test-season Elo scores against the season's own base rate, plus a pooled total."""
    return metrics.fold_scores(Inputs(spark, data_dir).elo_forecast())


def season_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding walk-forward folds over the ingested seasons."""
    return Inputs(spark, data_dir).folds()


def time_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fold's training games split by time into fit and calibrate parts."""
    t = Inputs(spark, data_dir)
    return backtest.time_holdout(t.games, t.folds())


def base_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out games forecast at their fold's training home-win rate."""
    t = Inputs(spark, data_dir)
    return backtest.base_rate_forecast(t.games, t.folds())


def reliability_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-frequency reliability curve of the Elo forecasts."""
    return metrics.reliability_quantile(Inputs(spark, data_dir).elo_forecast())


def approx_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-frequency reliability curve with approximate edges."""
    return metrics.approx_reliability(Inputs(spark, data_dir).elo_forecast())


def reliability_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-season ten-bucket reliability table of the Elo forecasts."""
    return metrics.reliability_uniform(Inputs(spark, data_dir).elo_forecast())


def graded(t: Inputs, predictions: DataFrame | None = None) -> DataFrame:
    return reports.grade_predictions(predictions if predictions is not None else t.elo_forecast(), t.games, t.teams)


def grade_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded, named Elo forecasts of every held-out game."""
    return graded(Inputs(spark, data_dir))


def season_report_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-season accuracy, log loss and confident-call accuracy."""
    return reports.season_report_card(graded(Inputs(spark, data_dir)))


def game_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's graded games in date order with readable result lines."""
    return reports.game_receipts(graded(Inputs(spark, data_dir)))


def confident_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct confident calls per season, most confident first."""
    return reports.confident_hits(graded(Inputs(spark, data_dir)))


def worst_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games whose forecast was furthest from the result, per season."""
    return reports.worst_misses(graded(Inputs(spark, data_dir)))


def overlap(t: Inputs, predictions: DataFrame | None = None) -> DataFrame:
    return market.market_overlap(predictions if predictions is not None else t.elo_forecast(), t.odds)


def market_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo forecasts of the games that have a consensus market row."""
    return overlap(Inputs(spark, data_dir))


def bet_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-stake bets on any positive edge of the Elo forecasts over the market."""
    return market.bet_ledger(overlap(Inputs(spark, data_dir)))


def bet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record of the flat-stake strategy at threshold 0."""
    return market.bet_summary(overlap(Inputs(spark, data_dir)))


def edge_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Betting record at edge thresholds 0, 0.02, 0.05, 0.08 and 0.10."""
    return market.edge_sweep(overlap(Inputs(spark, data_dir)))


def model_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo and market log loss on the same games."""
    return market.model_vs_market(overlap(Inputs(spark, data_dir)))


def closing_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return and closing-line value of Elo bets on the opening market, per season."""
    t = Inputs(spark, data_dir)
    forecasts = t.elo_forecast().join(t.games.select("game_id", "game_date"), "game_id")
    return market.closing_line_report(forecasts, market.quote_probabilities(t.raw("quotes"), t.raw("home_flags")))


def bookmaker_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which bookmakers forecast best and charge least, by their last quotes before each game."""
    t = Inputs(spark, data_dir)
    return market.bookmaker_scores(t.games, market.quote_probabilities(t.raw("quotes"), t.raw("home_flags")))


def kelly_bankroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each league's bankroll when Elo bets are sized by a quarter of their Kelly share."""
    t = Inputs(spark, data_dir)
    return market.kelly_bankroll(overlap(t), t.games)
