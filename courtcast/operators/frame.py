"""The modelling table: every game with its label and the sixteen point-in-time features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.operators import elo, features, roster
from courtcast.operators.ingest import GAME_COLUMNS
from courtcast.sources.schemas import FEATURES, TEAM_FEATURES

FRAME_COLUMNS = GAME_COLUMNS + FEATURES[:2] + features.feature_columns() + FEATURES[-2:]


def model_frame(
    games: DataFrame,
    player_stats: DataFrame | None = None,
    by: list[str] | None = None,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Games + pre-game Elo + rest and form + roster strength, in the model feature order.

    Roster strength is attached to the team-game rows before they are regrouped, so
    both sides cost one join. Without player data both roster columns are NULL.
    """
    by = list(by or [])
    form = features.team_form(features.team_long(games, by), by)
    if player_stats is not None:
        lineups = roster.lineup_strength(roster.player_ratings(player_stats, by=by), by)
        prev = roster.previous_lineup(lineups, by)
        form = form.join(prev, by + ["team_id", "game_id"], "left")
    else:
        form = form.withColumn("roster_strength", F.lit(None).cast("double"))
    wide = features.wide_by_game(form, TEAM_FEATURES + ["roster_strength"], by)
    if ledger is None:
        ledger = elo.elo_ledger(games, by=by)
    ratings = ledger.select(*by, "game_id", "home_elo", "away_elo")
    out = wide.join(ratings, by + ["game_id"], "left")
    return out.select(*by, *FRAME_COLUMNS)
