"""Feature jobs: team form, roster strength, the modelling table and its leakage audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import audit, features, frame, roster
from courtcast.plans.inputs import Inputs
from courtcast.sources import storage


def team_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two team-perspective rows per ingested game."""
    return features.team_long(Inputs(spark, data_dir).games)


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rest and form going into each team-game, from earlier games of the same season."""
    f = features.team_form(features.team_long(Inputs(spark, data_dir).games))
    return f.select(
        "game_id", "team_id", "season", "game_date", "rest_days", "is_b2b", "games_last_7",
        "roll_pdiff_5", "roll_pdiff_10", "win_pct_std",
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game with its teams' rest and form features."""
    return features.feature_table(Inputs(spark, data_dir).games)


def player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's rating going into each of their games."""
    return roster.player_ratings(Inputs(spark, data_dir).players)


def _lineups(t: Inputs) -> DataFrame:
    return roster.lineup_strength(roster.player_ratings(t.players))


def lineup_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes-weighted lineup rating per team-game."""
    return _lineups(Inputs(spark, data_dir)).select("team_id", "game_id", "game_date", "season", "lineup_strength")


def roster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous lineup strength of both teams going into each game."""
    t = Inputs(spark, data_dir)
    return roster.roster_features(t.games, _lineups(t))


def current_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's latest lineup strength."""
    return roster.current_roster(_lineups(Inputs(spark, data_dir)))


def model_frame_of(t: Inputs) -> DataFrame:
    return frame.model_frame(t.games, t.players, ledger=t.ledger)


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table, written partitioned by season to the shared folder and returned."""
    return storage.materialize(model_frame_of(Inputs(spark, data_dir)), spark, "model_frame", ["season"])


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature values that change when history is truncated at a cutoff and the cutoff day's results flipped."""
    t = Inputs(spark, data_dir)
    return audit.leakage_audit(t.games, t.players, model_frame_of(t))
