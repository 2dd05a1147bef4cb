"""Leakage audit: no feature of a game may read that game's own result or any later game.

For each cutoff date c the input is truncated to games dated before c plus the
games dated c with their results flipped (label inverted, scores swapped), and
player rows dated after c are removed. Every scenario is built in one plan, and the features of the
games dated c are then compared with the full build.

Ratings read all of history. One replay serves every cutoff: it plays the cutoff's flipped games on trial when it
comes to their day, and goes on with the real ones. Form reads one season, and a player's rating reads a fixed number of
earlier appearances. Only those rows are copied to a cutoff, which is then part of every partition and join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.operators import elo, frame
from courtcast.sources.schemas import FEATURES

#: Earlier appearances that a player's rating reads.
APPEARANCES = 20


def every_nth_date(games: DataFrame, step: int = 30) -> list:
    """Every ``step``-th distinct game date in date order, starting with the first (calendar-sized)."""
    dates = [r.game_date for r in games.select("game_date").distinct().orderBy("game_date").collect()]
    return dates[::step]


def _fan_out(df: DataFrame, days: list, seasons: Column) -> DataFrame:
    """Copy each row to the cutoffs that it may matter to: later ones, in one of its ``seasons``.

    ``days`` holds (cutoff, season) pairs; their number follows the calendar, not the games.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("cutoff"), F.lit(s).alias("season")) for c, s in days])
    fits = lambda d: (d["cutoff"] >= F.col("game_date")) & F.array_contains(seasons, d["season"])
    cutoffs = F.array_distinct(F.transform(F.filter(pairs, fits), lambda d: d["cutoff"]))
    return df.select("*", F.explode(cutoffs).alias("cutoff"))


def _season() -> Column:
    return F.coalesce("season", F.lit(""))


def _flipped(games: DataFrame) -> DataFrame:
    """Games with the results of each cutoff's own day turned round."""
    on_cut = F.col("game_date") == F.col("cutoff")
    turned = {"home_pts": F.col("away_pts"), "away_pts": F.col("home_pts"), "home_win": F.lit(1) - F.col("home_win")}
    return games.select(*[F.when(on_cut, turned[c]).otherwise(F.col(c)).alias(c) if c in turned else c for c in games.columns])


def _recent(players: DataFrame, days: list) -> DataFrame:
    """Player rows for every cutoff: those of its season and the appearances that their ratings read."""
    ahead = Window.partitionBy("player_id").orderBy(F.col("game_date").asc_nulls_last(), "game_id").rowsBetween(0, APPEARANCES)
    rows = players.withColumn("read_by", F.collect_set(_season()).over(ahead))
    return _fan_out(rows, days, F.col("read_by")).drop("read_by")


def _long_features(df: DataFrame, key: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES])
    return df.select(*key, F.inline(pairs))


def leakage_audit(
    games: DataFrame,
    players: DataFrame | None,
    full_frame: DataFrame,
    cutoffs: list | None = None,
    rel_tol: float = 1e-9,
) -> DataFrame:
    """One row per (cutoff, game, feature) whose value differs between the full and the truncated build."""
    cuts = list(cutoffs) if cutoffs is not None else every_nth_date(games)
    if not cuts:
        return full_frame.sparkSession.createDataFrame(
            [], "cutoff date, game_id string, feature string, full_value double, cut_value double"
        )
    days = games.where(F.col("game_date").isin(cuts)).select("game_date", _season()).distinct().collect()
    days = sorted(tuple(r) for r in days) or [(c, "") for c in cuts]
    flipped = _flipped(games.where(F.col("game_date").isin(cuts)).withColumn("cutoff", F.col("game_date"))).drop("cutoff")
    both = games.withColumn("flipped", F.lit(False)).unionByName(flipped.withColumn("flipped", F.lit(True)))
    ledger = elo.elo_ledger(both, trial="flipped").where("flipped").withColumn("cutoff", F.col("game_date"))
    season = _flipped(_fan_out(games, days, F.array(_season())))
    recent = _recent(players, days) if players is not None else None
    cut = frame.model_frame(season, recent, by=["cutoff"], ledger=ledger).filter(F.col("game_date") == F.col("cutoff"))
    cut_long = _long_features(cut, ["cutoff", "game_id"]).withColumnRenamed("value", "cut_value")
    full = full_frame.filter(F.col("game_date").isin(cuts)).withColumn("cutoff", F.col("game_date"))
    full_long = _long_features(full, ["cutoff", "game_id"]).withColumnRenamed("value", "full_value")
    both = full_long.join(cut_long, ["cutoff", "game_id", "feature"], "full")
    a, b = F.col("full_value"), F.col("cut_value")
    same = (a.isNull() & b.isNull()) | (
        a.isNotNull() & b.isNotNull() & (F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b)))
    )
    return both.filter(~same).select("cutoff", "game_id", "feature", "full_value", "cut_value")
