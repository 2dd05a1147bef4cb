"""Point-in-time team features: a feature of game G reads only games before G.

Games are unpivoted to one row per team and game, every rest and form window
runs over one ``(team_id, season)`` partitioning (one shuffle, windows sharing
it), and the rows are regrouped to one wide row per game by a conditional
aggregate on ``game_id`` rather than a self-join.

``by`` adds scenario columns (such as an audit cutoff) to every partition and
join key, so many variants of history build in one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.sources.schemas import TEAM_FEATURES

TEAM_LONG_COLUMNS = [
    "game_id",
    "game_date",
    "season",
    "league_id",
    "team_id",
    "pts_for",
    "pts_against",
    "won",
    "is_home",
    "point_diff",
]


def team_long(games: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Two team-perspective rows per game; ``won`` comes from home_win, never from points."""
    by = list(by or [])
    home = F.struct(
        F.col("home_team_id").alias("team_id"),
        F.col("home_pts").alias("pts_for"),
        F.col("away_pts").alias("pts_against"),
        F.col("home_win").alias("won"),
        F.lit(True).alias("is_home"),
    )
    away = F.struct(
        F.col("away_team_id").alias("team_id"),
        F.col("away_pts").alias("pts_for"),
        F.col("home_pts").alias("pts_against"),
        (F.lit(1) - F.col("home_win")).alias("won"),
        F.lit(False).alias("is_home"),
    )
    rows = games.select(*by, "game_id", "game_date", "season", "league_id", F.inline(F.array(home, away)))
    return rows.select(
        *by, *TEAM_LONG_COLUMNS[:-1], (F.col("pts_for") - F.col("pts_against")).alias("point_diff")
    )


def _team_season(by: list[str]):
    return Window.partitionBy(*by, "team_id", "season")


def team_form(long: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rest and form going into each team-game, from the team's earlier games of the same season.

    Row frames see an earlier game on the same day; the seven-day count is a range
    frame on the day number, so same-day games never count there.
    """
    by = list(by or [])
    seq = _team_season(by).orderBy(F.col("game_date").asc_nulls_last(), "game_id")
    days = _team_season(by).orderBy(F.unix_date("game_date")).rangeBetween(-7, -1)
    rest = F.datediff("game_date", F.lag("game_date").over(seq))
    return long.select(
        "*",
        rest.alias("rest_days"),
        F.count(F.lit(1)).over(days).cast("double").alias("games_last_7"),
        F.avg("point_diff").over(seq.rowsBetween(-5, -1)).alias("roll_pdiff_5"),
        F.avg("point_diff").over(seq.rowsBetween(-10, -1)).alias("roll_pdiff_10"),
        F.avg("won").over(seq.rowsBetween(Window.unboundedPreceding, -1)).alias("win_pct_std"),
    ).withColumn(
        "is_b2b", F.when(F.col("rest_days").isNotNull(), (F.col("rest_days") == 1).cast("double"))
    )


def wide_by_game(rows: DataFrame, features: list[str], by: list[str] | None = None) -> DataFrame:
    """Regroup team-game rows to one row per game: the game's own columns, then ``home_<f>`` and ``away_<f>``.

    The game columns are rebuilt from the two team rows, so no join back to the games
    table (and no extra shuffle) is needed.
    """
    by = list(by or [])
    h = F.struct("game_date", "season", "league_id", "team_id", "pts_for", "pts_against", "won", *features)
    a = F.struct("team_id", *features)
    g = rows.groupBy(*by, "game_id").agg(
        F.max(F.when(F.col("is_home"), h)).alias("h"),
        F.max(F.when(~F.col("is_home"), a)).alias("a"),
    )
    cols: list[Column] = [F.col(c) for c in by] + [
        F.col("game_id"),
        F.col("h.game_date").alias("game_date"),
        F.col("h.season").alias("season"),
        F.col("h.league_id").alias("league_id"),
        F.col("h.team_id").alias("home_team_id"),
        F.col("a.team_id").alias("away_team_id"),
        F.col("h.pts_for").alias("home_pts"),
        F.col("h.pts_against").alias("away_pts"),
        F.col("h.won").alias("home_win"),
    ]
    cols += [F.col(f"h.{f}").alias(f"home_{f}") for f in features]
    cols += [F.col(f"a.{f}").alias(f"away_{f}") for f in features]
    return g.select(*cols)


def feature_columns() -> list[str]:
    return [f"home_{c}" for c in TEAM_FEATURES] + [f"away_{c}" for c in TEAM_FEATURES]


def feature_table(games: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Each game with its home and away team's six rest and form features; missing history stays NULL."""
    by = list(by or [])
    form = team_form(team_long(games, by), by)
    return wide_by_game(form, TEAM_FEATURES, by)
