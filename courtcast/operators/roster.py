"""Roster strength: player ratings from earlier appearances, weighted into lineups.

A player's rating going into a game is the mean plus-minus of the previous 20
appearances (any team, any season), given at least 5 known values. A lineup's
strength is the minutes-weighted mean rating of its rated players who played;
a team's roster feature is its previous lineup strength that season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def player_ratings(
    player_stats: DataFrame, window: int = 20, min_known: int = 5, by: list[str] | None = None
) -> DataFrame:
    """Rating going into each appearance; zero-minute and unknown-margin rows still take a window place."""
    by = list(by or [])
    w = Window.partitionBy(*by, "player_id").orderBy(F.col("game_date").asc_nulls_last(), "game_id").rowsBetween(
        -window, -1
    )
    known = F.count("plus_minus").over(w)
    rating = F.when(known >= min_known, F.avg("plus_minus").over(w))
    return player_stats.select(
        *by, "game_id", "player_id", "team_id", "game_date", "season", "minutes", rating.alias("rating")
    )


def lineup_strength(ratings: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Minutes-weighted mean rating per team-game over rated players with minutes > 0."""
    by = list(by or [])
    played = ratings.filter(F.col("rating").isNotNull() & (F.col("minutes") > 0))
    return played.groupBy(*by, "team_id", "game_id").agg(
        F.max("game_date").alias("game_date"),
        F.max("season").alias("season"),
        (F.sum(F.col("rating") * F.col("minutes")) / F.sum("minutes")).alias("lineup_strength"),
    )


def previous_lineup(lineups: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The team's previous lineup strength that season, for each of its lineup rows."""
    by = list(by or [])
    w = Window.partitionBy(*by, "team_id", "season").orderBy(F.col("game_date").asc_nulls_last(), "game_id")
    return lineups.select(
        *by, "team_id", "game_id", F.lag("lineup_strength").over(w).alias("roster_strength")
    )


def latest_known_lineup(games: DataFrame, lineups: DataFrame, by: list[str] | None = None) -> DataFrame:
    """For every team-game, the team's latest lineup strength from an earlier game of that season.

    Unlike ``previous_lineup``, this doesn't depend on who played in the game itself: games without a rated player get a
    value too.
    """
    by = list(by or [])
    side = lambda s: games.select(*by, F.col(f"{s}_team_id").alias("team_id"), "game_id", "season", "game_date")
    rows = side("home").union(side("away")).join(lineups.select(*by, "team_id", "game_id", "lineup_strength"), by + ["team_id", "game_id"], "left")
    earlier = Window.partitionBy(*by, "team_id", "season").orderBy(F.col("game_date").asc_nulls_last(), "game_id").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select(*by, "team_id", "game_id", F.last("lineup_strength", ignorenulls=True).over(earlier).alias("roster_strength"))


def roster_features(games: DataFrame, lineups: DataFrame, by: list[str] | None = None, strict: bool = False) -> DataFrame:
    """home_ and away_roster_strength per game; NULL when that team-game has no lineup row, unless ``strict``.

    ``strict`` takes ``latest_known_lineup``, which reads nothing of the game itself.
    """
    by = list(by or [])
    prev = latest_known_lineup(games, lineups, by) if strict else previous_lineup(lineups, by)
    home = prev.select(*by, F.col("team_id").alias("home_team_id"), "game_id",
                       F.col("roster_strength").alias("home_roster_strength"))
    away = prev.select(*by, F.col("team_id").alias("away_team_id"), "game_id",
                       F.col("roster_strength").alias("away_roster_strength"))
    base = games.select(*by, "game_id", "home_team_id", "away_team_id")
    return (
        base.join(home, by + ["game_id", "home_team_id"], "left")
        .join(away, by + ["game_id", "away_team_id"], "left")
        .select(*by, "game_id", "home_roster_strength", "away_roster_strength")
    )


def current_roster(lineups: DataFrame) -> DataFrame:
    """Each team's latest lineup strength from any season."""
    latest = F.max_by(F.struct("lineup_strength", "game_date", "game_id"), F.struct("game_date", "game_id"))
    return lineups.groupBy("team_id").agg(latest.alias("r")).select(
        "team_id", "r.lineup_strength", "r.game_date", "r.game_id"
    )
