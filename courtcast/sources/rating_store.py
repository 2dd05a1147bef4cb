"""Ratings that are kept from batch to batch, so that new rows rate again only what they can have changed.

Below ``store``, ``games/batch=i`` holds all games of every league that batch i touched, with their ratings, and
``teams/batch=i`` the latest rating of each of their teams. A league's current rows are those of its last batch. Finished
batches are never written again. A batch that was stopped starts over from the ones before it. Its teams are written
last, which finishes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.operators import elo
from courtcast.operators.ingest import GAME_COLUMNS
from courtcast.sources import schemas, storage
from courtcast.sources.incremental import path_exists

RATINGS = ["home_elo", "away_elo", "home_elo_post", "away_elo_post"]
ROW = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in schemas.GAMES] + [f"{r} double" for r in RATINGS] + ["rated_in int"])
#: Games without a date are played last.
LAST_DAY = "9999-12-31"


def _day() -> F.Column:
    return F.coalesce("game_date", F.lit(LAST_DAY).cast("date"))


def rated_games(spark: SparkSession, store: str, upto: int) -> DataFrame:
    """Every game with its ratings, as of batch ``upto``."""
    if upto < 1:
        return spark.createDataFrame([], ROW)
    stored = spark.read.schema(f"{ROW}, batch int").parquet(f"{store}/games").where(F.col("batch") <= upto)
    last = stored.groupBy("league_id").agg(F.max("batch").alias("batch"))
    return stored.join(last, ["league_id", "batch"]).where("home_elo is not null").select(*GAME_COLUMNS, *RATINGS, "rated_in")


def team_ratings(rated: DataFrame) -> DataFrame:
    """Each team's rating after its last game of ``rated``."""
    side = lambda s: F.struct(F.col(f"{s}_team_id").alias("team_id"), F.col(f"{s}_elo_post").alias("elo"))
    sides = rated.select("league_id", F.struct(_day(), "game_id").alias("at"), F.inline(F.array(side("home"), side("away"))))
    return sides.groupBy("league_id", "team_id").agg(F.max_by("elo", "at").alias("elo"))


def _earliest_changes(games: DataFrame, rated: DataFrame) -> DataFrame:
    """Per league with a gained, lost or changed game: the earliest date of one, before or after the change."""
    row = F.struct(*GAME_COLUMNS)
    both = games.select("game_id", row.alias("new")).join(rated.select("game_id", row.alias("old")), "game_id", "full")
    changed = both.where(~F.col("new").eqNullSafe(F.col("old"))).select(F.explode(F.array("new", "old")).alias("g")).where("g is not null")
    return changed.select("g.league_id", F.col("g.game_date").alias("game_date")).groupBy("league_id").agg(F.min(_day()).alias("since"))


def rate_batch(spark: SparkSession, store: str, games: DataFrame, batch: int) -> None:
    """Bring the store up to ``games``, all games known by now, as batch number ``batch`` (1, 2, ...)."""
    if path_exists(spark, f"{store}/teams/batch={batch}/_SUCCESS"):
        return
    games = storage.materialize(games, spark, "rating-games")
    rated = rated_games(spark, store, batch - 1)
    since = storage.materialize(_earliest_changes(games, rated), spark, "rating-changes")
    kept = rated.join(since, "league_id").where(_day() < F.col("since")).drop("since")
    start = team_ratings(kept)
    again = games.join(since, "league_id").where(_day() >= F.col("since")).drop("since")
    for side in ("home", "away"):
        of_side = start.select("league_id", F.col("team_id").alias(f"{side}_team_id"), F.col("elo").alias(f"{side}_start"))
        again = again.join(of_side, ["league_id", f"{side}_team_id"], "left")
    replayed = elo.elo_ledger(again).select("game_id", *RATINGS).join(games, "game_id").withColumn("rated_in", F.lit(batch))
    # Lost games stay without ratings, so a league that loses its only game has a last batch too.
    lost = rated.join(games, "game_id", "left_anti").withColumns({**{r: F.lit(None).cast("double") for r in RATINGS}, "rated_in": F.lit(batch)})
    lost = lost.join(kept.select("game_id"), "game_id", "left_anti")
    columns = [*GAME_COLUMNS, *RATINGS, "rated_in"]
    storage.write_parquet(kept.select(columns).union(replayed.select(columns)).union(lost.select(columns)), f"{store}/games/batch={batch}")
    touched = rated_games(spark, store, batch).join(since, "league_id", "left_semi")
    storage.write_parquet(team_ratings(touched), f"{store}/teams/batch={batch}")
