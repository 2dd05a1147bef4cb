"""Ingest: landed team and player logs -> validated game and player tables.

The team log has one row per team per game. A game is kept only when, after
removing repeated and re-landed rows, it has exactly one home row and one away
row with two non-NULL, unequal scores. Every other game is quarantined with a
reason rather than silently dropped, and the same classification feeds the
data-quality reports, so reports and tables can never disagree.

Plan shape: two aggregations, each with a map-side partial step, so a hot game
id (or a flood of repeats) collapses before it is shuffled:
``(game_id, team_id)`` -> latest row, then ``game_id`` -> paired game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.dates import parse_game_date

GAME_COLUMNS = [
    "game_id",
    "game_date",
    "season",
    "league_id",
    "home_team_id",
    "away_team_id",
    "home_pts",
    "away_pts",
    "home_win",
]

PLAYER_COLUMNS = [
    "game_id",
    "game_date",
    "season",
    "league_id",
    "team_id",
    "player_id",
    "player_name",
    "minutes",
    "pts",
    "reb",
    "ast",
    "plus_minus",
]


def latest_team_rows(team_log: DataFrame) -> DataFrame:
    """One row per (game_id, team_id): the latest landed version, plus how many copies landed.

    Ties on ``loaded_at`` are broken by the rest of the row, so the choice is
    deterministic and a recomputed task gives the same answer.
    """
    latest = F.max(F.struct("loaded_at", "pts", "matchup", "game_date", "season", "league_id"))
    return (
        team_log.groupBy("game_id", "team_id")
        .agg(latest.alias("r"), F.count(F.lit(1)).alias("n_copies"))
        .select(
            "game_id",
            "team_id",
            "n_copies",
            F.col("r.loaded_at").alias("loaded_at"),
            F.col("r.pts").alias("pts"),
            F.col("r.matchup").alias("matchup"),
            F.col("r.game_date").alias("game_date"),
            F.col("r.season").alias("season"),
            F.col("r.league_id").alias("league_id"),
        )
    )


def classify_games(team_log: DataFrame) -> DataFrame:
    """One row per game id of the team log with its sides and an ingest status.

    status is ``ok``, ``unpaired``, ``tie`` or ``missing_score``. A row is the away
    side when its matchup contains ``@``; otherwise it is the home side.
    """
    return classify_sides(latest_team_rows(team_log))


def classify_sides(sides: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``classify_games`` over team rows already reduced to one latest row per (game_id, team_id), and per ``by``."""
    by = list(by or [])
    rows = sides.withColumn("is_away", F.col("matchup").contains("@"))
    side = F.struct("team_id", "pts", "game_date", "season", "league_id")
    g = rows.groupBy(*by, "game_id").agg(
        F.count_if(~F.col("is_away")).cast("int").alias("n_home"),
        F.count_if(F.col("is_away")).cast("int").alias("n_away"),
        F.max(F.when(~F.col("is_away"), side)).alias("h"),
        F.max(F.when(F.col("is_away"), side)).alias("a"),
        F.min(F.struct("league_id", "season")).alias("any_row"),
        (F.sum("n_copies") - F.count(F.lit(1))).alias("n_repeat_rows"),
    )
    paired = (F.col("n_home") == 1) & (F.col("n_away") == 1)
    missing = F.col("h.pts").isNull() | F.col("a.pts").isNull()
    status = (
        F.when(~paired, F.lit("unpaired"))
        .when(missing, F.lit("missing_score"))
        .when(F.col("h.pts") == F.col("a.pts"), F.lit("tie"))
        .otherwise(F.lit("ok"))
    )
    return g.select(
        *by,
        "game_id",
        "n_home",
        "n_away",
        "n_repeat_rows",
        F.col("any_row.league_id").alias("group_league_id"),
        F.col("any_row.season").alias("group_season"),
        status.alias("status"),
        parse_game_date(F.col("h.game_date")).alias("game_date"),
        F.col("h.season").alias("season"),
        F.col("h.league_id").alias("league_id"),
        F.col("h.team_id").alias("home_team_id"),
        F.col("a.team_id").alias("away_team_id"),
        F.col("h.pts").alias("home_pts"),
        F.col("a.pts").alias("away_pts"),
    )


def games_from_classified(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("status") == "ok").select(
        *GAME_COLUMNS[:-1],
        (F.col("home_pts") > F.col("away_pts")).cast("int").alias("home_win"),
    )


def ingest_games(team_log: DataFrame) -> DataFrame:
    """Validated games: one row per paired, scored, non-tied game of the team log."""
    return games_from_classified(classify_games(team_log))


def quarantined_games(classified: DataFrame) -> DataFrame:
    """Game ids that did not become games, with the reason."""
    return classified.filter(F.col("status") != "ok").select(
        "game_id",
        F.col("group_league_id").alias("league_id"),
        F.col("group_season").alias("season"),
        F.col("status").alias("reason"),
        "n_home",
        "n_away",
    )


def unpaired_games(classified: DataFrame) -> DataFrame:
    """Game ids without exactly one home and one away row, with why they failed to pair."""
    reason = (
        F.when((F.col("n_home") == 0) & (F.col("n_away") == 2), F.lit("neutral_site"))
        .when(F.col("n_home") + F.col("n_away") == 1, F.lit("missing_side"))
        .otherwise(F.lit("anomalous"))
    )
    return classified.filter(F.col("status") == "unpaired").select(
        "game_id",
        F.col("group_league_id").alias("league_id"),
        F.col("group_season").alias("season"),
        "n_home",
        "n_away",
        reason.alias("reason"),
    )


def game_quality_report(classified: DataFrame, expected_games: int = 1230) -> DataFrame:
    """Per (league, season) counts of kept, tied, unscored and unpaired games and repeated rows."""
    st = F.col("status")
    rep = classified.groupBy(
        F.col("group_league_id").alias("league_id"), F.col("group_season").alias("season")
    ).agg(
        F.count_if(st == "ok").alias("n_games"),
        F.count_if(st == "tie").alias("n_ties"),
        F.count_if(st == "missing_score").alias("n_missing_score"),
        F.count_if(st == "unpaired").alias("n_unpaired"),
        F.sum("n_repeat_rows").cast("long").alias("n_repeat_rows"),
    )
    return rep.select(
        "*",
        (F.col("n_games") != F.lit(expected_games)).alias("short_season"),
        (F.col("n_missing_score") == 0).alias("ok"),
    )


def latest_player_rows(player_log: DataFrame) -> DataFrame:
    """One row per (game_id, player_id) with both ids present: the latest landed version."""
    keyed = player_log.filter(F.col("game_id").isNotNull() & F.col("player_id").isNotNull())
    latest = F.max(
        F.struct(
            "loaded_at",
            "game_date",
            "season",
            "league_id",
            "team_id",
            "player_name",
            "min",
            "pts",
            "reb",
            "ast",
            "plus_minus",
        )
    )
    return keyed.groupBy("game_id", "player_id").agg(latest.alias("r")).select(
        "game_id", "player_id", "r.*"
    )


def ingest_players(player_log: DataFrame) -> DataFrame:
    """Cleaned player box scores: one row per (game_id, player_id); NULL minutes and margins stay NULL."""
    r = latest_player_rows(player_log)
    return r.select(
        "game_id",
        parse_game_date(F.col("game_date")).alias("game_date"),
        "season",
        "league_id",
        "team_id",
        "player_id",
        "player_name",
        F.col("min").alias("minutes"),
        "pts",
        "reb",
        "ast",
        "plus_minus",
    )


def quarantined_players(player_log: DataFrame) -> DataFrame:
    """Player rows that cannot be keyed, with the reason."""
    reason = F.when(F.col("game_id").isNull(), F.lit("null_game_id")).otherwise(F.lit("null_player_id"))
    return player_log.filter(F.col("game_id").isNull() | F.col("player_id").isNull()).withColumn(
        "reason", reason
    )


def player_quality_report(player_log: DataFrame, min_rows_per_game: float = 16.0) -> DataFrame:
    """Per (league, season): rows, NULL ids, games and mean keyed player rows per game."""
    rep = player_log.groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("player_id").isNull()).alias("n_null_player_id"),
        F.count_if(F.col("game_id").isNull()).alias("n_null_game_id"),
        F.count_distinct("game_id").alias("n_games"),
        F.count_distinct("game_id", "player_id").alias("n_keyed"),
    )
    rpg = F.when(F.col("n_games") > 0, F.col("n_keyed") / F.col("n_games"))
    return rep.select(
        "league_id",
        "season",
        "n_rows",
        "n_null_player_id",
        "n_null_game_id",
        "n_games",
        rpg.alias("rows_per_game"),
        (rpg < F.lit(min_rows_per_game)).alias("low_coverage"),
        ((F.col("n_null_player_id") == 0) & (F.col("n_null_game_id") == 0)).alias("ok"),
    )


def require_ok(report: DataFrame, what: str, path: str) -> None:
    """Strict mode: fail when any league-season of the report written to ``path`` is not ok."""
    bad = report.filter(~F.col("ok")).count()
    if bad:
        raise ValueError(f"{what} failed validation for {bad} league-seasons; see the rows that are not ok in {path}")
