"""Walk-forward folds and the forecasts that need no fitted model.

Folds are expanding: each season after the first ``min_train`` is tested on a
model trained on every earlier season. The list of seasons is the only thing
that reaches the driver; it is tiny and bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions.ratings import HOME_ADVANTAGE


def season_list(games: DataFrame) -> list[str]:
    """Distinct season labels in text order (a calendar-sized list)."""
    return [r.season for r in games.select("season").distinct().orderBy("season").collect()]


def fold_plan(seasons: list[str], min_train: int = 3) -> list[tuple[int, str, list[str]]]:
    """(fold, test season, training seasons) for every season after the first ``min_train``."""
    if len(seasons) <= min_train:
        raise ValueError(
            f"walk-forward needs more than {min_train} seasons to test anything; found {len(seasons)}"
        )
    return [(i - min_train, seasons[i - 1], seasons[: i - 1]) for i in range(min_train + 1, len(seasons) + 1)]


def season_folds(spark: SparkSession, seasons: list[str], min_train: int = 3) -> DataFrame:
    """One row per (test season, season) with role train or test; later seasons never train."""
    rows = []
    for fold, test, train in fold_plan(seasons, min_train):
        rows += [(fold, test, s, "train") for s in train] + [(fold, test, test, "test")]
    return spark.createDataFrame(rows, "fold int, test_season string, season string, role string")


def train_pairs(folds: DataFrame) -> DataFrame:
    return folds.filter(F.col("role") == "train").select("fold", "test_season", "season")


def base_rate_forecast(games: DataFrame, folds: DataFrame) -> DataFrame:
    """Each held-out game gets the home-win rate of its fold's training seasons.

    Seasons are summed once, then cumulated through the (calendar-sized) fold table,
    so no game row is copied per fold.
    """
    per_season = games.groupBy("season").agg(F.sum("home_win").alias("wins"), F.count(F.lit(1)).alias("n"))
    rate = (
        F.broadcast(train_pairs(folds))
        .join(per_season, "season")
        .groupBy("test_season")
        .agg((F.sum("wins") / F.sum("n")).alias("p"))
    )
    test = games.select("game_id", "season", "home_win")
    return test.join(F.broadcast(rate.withColumnRenamed("test_season", "season")), "season").select(
        F.lit("base_rate").alias("model"), "game_id", "season", "home_win", "p"
    )


def elo_forecast(ledger: DataFrame, test_seasons: list[str], model: str = "elo") -> DataFrame:
    """Held-out Elo forecasts: ratings keep updating through the test season, so one replay serves all folds."""
    return ledger.filter(F.col("season").isin(test_seasons)).select(
        F.lit(model).alias("model"), "game_id", "season", "home_win", F.col("expected").alias("p")
    )


def time_holdout(games: DataFrame, folds: DataFrame, holdout_frac: float = 0.2) -> DataFrame:
    """Split each fold's training games by time: the first floor(n(1 - f)) fit, the rest calibrate.

    Positions come from per-date counts cumulated over dates and a row number within
    the date, so no window spans a whole fold.
    """
    tr = F.broadcast(train_pairs(folds))
    rows = games.select("game_id", "game_date", "season").join(tr, "season")
    per_date = rows.groupBy("test_season", "game_date").agg(F.count(F.lit(1)).alias("n_day"))
    from pyspark.sql import Window

    w_dates = Window.partitionBy("test_season").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy("test_season")
    offsets = per_date.select(
        "test_season",
        "game_date",
        F.coalesce(F.sum("n_day").over(w_dates), F.lit(0)).alias("before"),
        F.sum("n_day").over(w_all).alias("n_train"),
    )
    w_day = Window.partitionBy("test_season", "game_date").orderBy("game_id")
    pos = rows.join(offsets, ["test_season", "game_date"]).select(
        "test_season", "game_id", (F.col("before") + F.row_number().over(w_day)).alias("pos"), "n_train"
    )
    cut = F.floor(F.col("n_train") * F.lit(1.0 - holdout_frac))
    return pos.select(
        "test_season",
        "game_id",
        F.when(F.col("pos") <= cut, F.lit("fit")).otherwise(F.lit("calibrate")).alias("role"),
    )


def default_home_adv() -> float:
    return HOME_ADVANTAGE
