"""Rating jobs: Elo replays, their ledger and forecasts, and the serving snapshot of teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtcast.functions import scoring
from courtcast.functions.ratings import HOME_ADVANTAGE, K_FACTOR, expected_home
from courtcast.operators import elo, features, metrics, reports, serving
from courtcast.plans.inputs import Inputs
from courtcast.sources import storage

SWEEP_K = [5.0, 10.0, 20.0, 40.0]
SWEEP_HOME_ADV = [0.0, 50.0, 60.0, 75.0, 100.0, 125.0]


def elo_pregame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin-weighted ratings of both teams going into every game."""
    return elo.pregame_ratings(Inputs(spark, data_dir).ledger)


def elo_win_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win/loss ratings going into every game (no margin weighting; scores unread)."""
    return elo.pregame_ratings(elo.elo_ledger(Inputs(spark, data_dir).games, use_mov=False))


def elo_update_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected result, multiplier, change and post-game ratings of every game."""
    return Inputs(spark, data_dir).ledger.select(
        "game_id",
        "league_id",
        "home_elo",
        "away_elo",
        "expected",
        "multiplier",
        "change",
        "home_elo_post",
        "away_elo_post",
    )


def elo_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's rating after its last game."""
    return elo.final_ratings(Inputs(spark, data_dir).ledger).select("team_id", "league_id", "elo", "n_games")


def rating_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-win probability of every game from the pre-game ratings and the home bonus."""
    r = elo.pregame_ratings(Inputs(spark, data_dir).ledger)
    return r.select("game_id", "home_elo", "away_elo", expected_home("home_elo", "away_elo").alias("p_home"))


def elo_sweep_scores(games: DataFrame, grid: list[float], use_mov: bool = False, last_seasons: int = 3) -> DataFrame:
    """Scores of Elo on the latest seasons for each candidate home bonus, all replays in one job.

    Games are fanned out over the (parameter-sized) grid and each (grid value, league)
    pool replays independently.
    """
    vals = F.array(*[F.lit(float(x)) for x in grid])
    fanned = games.select("*", F.explode(vals).alias("home_adv"))
    ledger = elo.elo_ledger(fanned, home_adv="home_adv", use_mov=use_mov, by=["home_adv"])
    recent = (
        games.select("season").distinct().orderBy(F.desc("season")).limit(last_seasons)
    )
    scored = ledger.join(F.broadcast(recent), "season", "left_semi").withColumnRenamed("expected", "p")
    s = scored.groupBy("home_adv").agg(*scoring.score_columns("home_win", "p", scoring.REPORT_EPS))
    return metrics.ranked(s, ["log_loss", "home_adv"]).select(
        "home_adv", "n", "log_loss", "brier", "accuracy", F.col("rank").cast("int")
    )


def elo_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win/loss Elo forecast quality for each home bonus of the grid, on the last three seasons."""
    return elo_sweep_scores(Inputs(spark, data_dir).games, SWEEP_HOME_ADV)


def _grid_ledger(games: DataFrame, ks: list[float], home_advs: list[float], use_mov: bool = True) -> DataFrame:
    """Forecasts ``p`` of every game for every pair of update size and home bonus.

    Every (pair, league) pool replays independently, so the grid adds tasks, not longer ones.
    """
    grid = F.array(*[F.struct(F.lit(float(k)).alias("k"), F.lit(float(h)).alias("home_adv")) for k in ks for h in home_advs])
    fanned = games.select("*", F.explode(grid).alias("pair")).select("*", "pair.*").drop("pair")
    ledger = elo.elo_ledger(fanned, k="k", home_adv="home_adv", use_mov=use_mov, by=["k", "home_adv"])
    return ledger.withColumnRenamed("expected", "p")


def league_parameter_scores(games: DataFrame, ks: list[float], home_advs: list[float], use_mov: bool = True, last_seasons: int = 3) -> DataFrame:
    """Elo forecast scores on each league's latest seasons, for every pair of update size and home bonus."""
    newest = Window.partitionBy("league_id").orderBy(F.desc("season"))
    recent = games.select("league_id", "season").distinct().withColumn("age", F.row_number().over(newest))
    recent = recent.filter(F.col("age") <= last_seasons).drop("age")
    scored = _grid_ledger(games, ks, home_advs, use_mov).join(recent, ["league_id", "season"], "left_semi")
    scores = scored.groupBy("league_id", "k", "home_adv").agg(*scoring.score_columns("home_win", "p", scoring.REPORT_EPS))
    best = Window.partitionBy("league_id").orderBy("log_loss", "k", "home_adv")
    return scores.select("league_id", "k", "home_adv", "n", "log_loss", "brier", "accuracy", F.row_number().over(best).alias("rank"))


def elo_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which update size and home bonus forecast each league's last three seasons best."""
    return league_parameter_scores(Inputs(spark, data_dir).games, SWEEP_K, SWEEP_HOME_ADV)


def tuned_seasons(games: DataFrame, ks: list[float], home_advs: list[float], past: int = 3) -> DataFrame:
    """For each league's season after the first ``past``: the pair that forecast the ``past`` seasons before it best.

    ``log_loss`` is what the chosen pair then scores on the season itself, next to the default pair. The choice reads no game of it.
    """
    loss = scoring.log_loss_term("home_win", "p", scoring.REPORT_EPS)
    sums = _grid_ledger(games, ks, home_advs).groupBy("league_id", "season", "k", "home_adv").agg(F.sum(loss).alias("loss"), F.count("*").alias("n"))
    # Every pair has a row in each of its league's seasons, so rows before a season are the seasons before it.
    earlier = Window.partitionBy("league_id", "k", "home_adv").orderBy("season").rowsBetween(-past, -1)
    scored = sums.select(
        "*", (F.sum("loss").over(earlier) / F.sum("n").over(earlier)).alias("tuning_log_loss"),
        F.count("*").over(earlier).alias("seasons"), (F.col("loss") / F.col("n")).alias("log_loss"),
    ).where(F.col("seasons") == past)
    is_default = (F.col("k") == K_FACTOR) & (F.col("home_adv") == HOME_ADVANTAGE)
    best = scored.groupBy("league_id", F.col("season").alias("test_season")).agg(
        F.min(F.struct("tuning_log_loss", "k", "home_adv", "n", "log_loss")).alias("best"),
        F.max(F.when(is_default, F.col("log_loss"))).alias("default_log_loss"),
    )
    return best.select("league_id", "test_season", "best.k", "best.home_adv", "best.tuning_log_loss", "best.n", "best.log_loss", "default_log_loss")


def elo_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update size and home bonus tuned on past seasons only, and how the choice does on the next one."""
    return tuned_seasons(Inputs(spark, data_dir).games, SWEEP_K, SWEEP_HOME_ADV)


def elo_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward Elo predictions of every held-out game."""
    return Inputs(spark, data_dir).elo_forecast()


def team_states_frame(t: Inputs) -> DataFrame:
    final = elo.final_ratings(t.ledger)
    return serving.team_states(features.team_long(t.games), final)


def team_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving snapshot per team, written to the shared folder and returned."""
    return storage.materialize(team_states_frame(Inputs(spark, data_dir)), spark, "team_states")


def data_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest game date, latest season and the list of seasons."""
    return reports.data_horizon(Inputs(spark, data_dir).games)


def active_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams that played in the latest season, ranked by display name."""
    t = Inputs(spark, data_dir)
    return reports.active_teams(t.games, t.teams)
