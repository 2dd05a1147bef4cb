"""Season reports over graded forecasts, and table-level summaries of the ingested data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.functions import scoring
from courtcast.functions.dates import season_label
from courtcast.operators.ranking import numbered

DISRUPTED_SEASONS = ["2011-12", "2019-20", "2020-21"]
CONFIDENT = 0.3
# Parts that a season's games are cut into when they are ranked by a value between 0 and 1.
RANK_BINS = 1000


def team_names(teams: DataFrame) -> DataFrame:
    return teams.select("team_id", F.col("full_name").alias("name"))


def _display(name_col: str, id_col: str):
    return F.coalesce(F.col(name_col), F.col(id_col).cast("string"))


def grade_predictions(predictions: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """Each forecast with date, score and team names, the call (0.5 calls home), its correctness and confidence."""
    g = games.select("game_id", "game_date", "home_team_id", "away_team_id", "home_pts", "away_pts")
    names = team_names(teams)
    base = predictions.select("game_id", "season", "home_win", "p").join(g, "game_id", "left")
    hn = names.select(F.col("team_id").alias("home_team_id"), F.col("name").alias("home_name"))
    an = names.select(F.col("team_id").alias("away_team_id"), F.col("name").alias("away_name"))
    named = base.join(hn, "home_team_id", "left").join(an, "away_team_id", "left")
    pred = (F.col("p") >= 0.5).cast("int")
    return named.select(
        "game_id",
        "season",
        "game_date",
        _display("home_name", "home_team_id").alias("home"),
        _display("away_name", "away_team_id").alias("away"),
        "home_pts",
        "away_pts",
        "home_win",
        F.col("p").alias("p_home"),
        pred.alias("pred_home_win"),
        (pred == F.col("home_win")).cast("int").alias("correct"),
        (F.abs(F.col("p") - F.lit(0.5)) * F.lit(2.0)).alias("confidence"),
    )


def season_report_card(graded: DataFrame) -> DataFrame:
    """Games, accuracy, log loss and accuracy on confident calls, per season."""
    conf = F.col("confidence") >= CONFIDENT
    return graded.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("correct").alias("accuracy"),
        F.avg(scoring.log_loss_term("home_win", "p_home", scoring.REPORT_EPS)).alias("log_loss"),
        F.count_if(conf).alias("n_confident"),
        F.avg(F.when(conf, F.col("correct"))).alias("confident_accuracy"),
    )


def game_receipts(graded: DataFrame) -> DataFrame:
    """Each season's games in date order with a readable result line and outcome labels."""
    graded = numbered(graded, "season", F.coalesce("game_date", F.lit("9999-12-31").cast("date")), ["game_id"])
    result = F.concat_ws(
        " ",
        F.col("home"),
        F.concat(F.col("home_pts").cast("string"), F.lit("–"), F.col("away_pts").cast("string")),
        F.col("away"),
    )
    return graded.select(
        "season",
        "rank",
        "game_id",
        "game_date",
        result.alias("result"),
        (F.col("p_home") * F.lit(100.0)).alias("pct"),
        F.when(F.col("home_win") == 1, F.lit("Home won")).otherwise(F.lit("Away won")).alias("actual"),
        F.when(F.col("correct") == 1, F.lit("✓")).otherwise(F.lit("✗")).alias("mark"),
    )


def confident_hits(graded: DataFrame, k: int | None = None) -> DataFrame:
    """Correct calls with confidence >= 0.3, most confident first within each season."""
    hits = graded.filter((F.col("confidence") >= CONFIDENT) & (F.col("correct") == 1))
    hits = numbered(hits, "season", -F.floor(F.col("confidence") * RANK_BINS), [F.desc("confidence"), "game_id"])
    out = hits.select(
        "season", "rank", "game_id", "game_date", "home", "away", "p_home", "confidence"
    )
    return out if k is None else out.filter(F.col("rank") <= k)


def worst_misses(graded: DataFrame, k: int | None = None) -> DataFrame:
    """Games whose forecast was furthest from the result, per season."""
    surprise = F.abs(F.col("home_win") - F.col("p_home"))
    graded = graded.withColumn("surprise", surprise)
    graded = numbered(graded, "season", -F.floor(F.col("surprise") * RANK_BINS), [F.desc("surprise"), "game_id"])
    out = graded.select(
        "season",
        "rank",
        "game_id",
        "game_date",
        "home",
        "away",
        "p_home",
        "home_win",
        "surprise",
    )
    return out if k is None else out.filter(F.col("rank") <= k)


def data_horizon(games: DataFrame) -> DataFrame:
    """Latest game date, latest season, the seasons in text order and the number of games."""
    return games.agg(
        F.max("game_date").alias("last_date"),
        F.max("season").alias("last_season"),
        F.sort_array(F.collect_set("season")).alias("seasons"),
        F.count(F.lit(1)).alias("n_games"),
    )


def active_teams(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Teams that played in the latest season, ranked by display name, ties by id."""
    latest = games.agg(F.max("season").alias("season"))
    in_latest = games.join(F.broadcast(latest), "season", "left_semi")
    ids = in_latest.select(F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")).distinct()
    named = ids.join(team_names(teams), "team_id", "left").select(
        "team_id", _display("name", "team_id").alias("name")
    )
    w = Window.orderBy("name", "team_id")
    return named.select("team_id", "name", F.row_number().over(w).alias("rank"))


def season_calendar(
    spark: SparkSession,
    games: DataFrame,
    first_year: int = 2004,
    last_year: int = 2025,
    disrupted: list[str] | None = None,
) -> DataFrame:
    """Season dimension for an inclusive year range, with a disrupted flag and the ingested games per season."""
    dis = list(DISRUPTED_SEASONS if disrupted is None else disrupted)
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("start_year"))
    cal = years.select(season_label(F.col("start_year")).alias("season"), "start_year")
    counts = games.groupBy("season").agg(F.count(F.lit(1)).alias("n"))
    return cal.join(counts, "season", "left").select(
        "season",
        "start_year",
        F.col("season").isin(dis).alias("disrupted"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_games"),
    )


def ingest_summary(games: DataFrame, player_stats: DataFrame, disrupted: list[str] | None = None) -> DataFrame:
    """Per season: games, player rows and distinct players; plus a total row with season NULL."""
    dis = list(DISRUPTED_SEASONS if disrupted is None else disrupted)
    g = games.select("season", F.lit(1).alias("is_game"), F.lit(None).cast("long").alias("player_id"))
    p = player_stats.select("season", F.lit(0).alias("is_game"), "player_id")
    both = g.unionByName(p)
    r = both.rollup("season").agg(
        F.count_if(F.col("is_game") == 1).alias("n_games"),
        F.count_if(F.col("is_game") == 0).alias("n_player_rows"),
        F.count_distinct("player_id").alias("n_players"),
        F.count_distinct("season").alias("n_seasons_all"),
        F.grouping("season").alias("is_total"),
    )
    total = F.col("is_total") == 1
    return r.select(
        F.when(~total, F.col("season")).alias("season"),
        "n_games",
        "n_player_rows",
        "n_players",
        F.when(~total, F.col("season").isin(dis)).alias("disrupted"),
        F.when(total, F.col("n_seasons_all")).alias("n_seasons"),
    )
