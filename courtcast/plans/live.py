"""Jobs that follow the team log as it lands: forecasts of each morning, and ratings kept from batch to batch."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions.ratings import expected_home
from courtcast.operators import ingest, live
from courtcast.plans.inputs import Inputs
from courtcast.sources import rating_store, storage
from courtcast.sources.incremental import path_exists

PAIRING = ["game_id", "league_id", "game_date", "home_team_id", "away_team_id"]


def live_forecast_record(spark: SparkSession, data_dir: str, store: str | None = None, season: str | None = None) -> DataFrame:
    """Forecasts of a season's games from what had landed by their mornings, next to the forecasts of hindsight.

    Forecasts are appended to ``store`` by day (by default a new folder). Passing a store again adds only games that it doesn't have yet,
    and leaves stored forecasts as they are. The season is the latest one unless given.
    """
    t = Inputs(spark, data_dir)
    store = store or storage.run_dir(spark, "live_forecasts")
    if season is None:
        season = t.games.agg(F.max("season")).first()[0]
    games = t.games.where(F.col("season") == season)
    stored = lambda: spark.read.schema(live.FORECAST).parquet(store)
    asked = games.join(stored(), PAIRING, "left_anti") if path_exists(spark, store) else games
    made = live.morning_forecasts(asked, live.game_changes(t.team_log))
    made.repartition("game_date").write.mode("append").partitionBy("game_date").parquet(store)
    hindsight = t.ledger.select("game_id", expected_home("home_elo", "away_elo").alias("p_hindsight"))
    return games.join(stored(), PAIRING, "left").join(hindsight, "game_id").select("game_id", "league_id", "game_date", "home_win", "n_known", "p_live", "p_hindsight")


def live_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league and month, whether the live forecasts hold what they promise or drift."""
    return live.calibration_by_month(live_forecast_record(spark, data_dir))


def yearly_cuts(team_log: DataFrame) -> list[datetime]:
    """Midnight (UTC) of each 1 January between the first and the last landing, then the last landing."""
    micros = team_log.agg(F.min(F.unix_micros("loaded_at")), F.max(F.unix_micros("loaded_at"))).first()
    if micros[0] is None:
        return []
    first, last = (datetime.fromtimestamp(m // 1_000_000, timezone.utc).replace(microsecond=m % 1_000_000) for m in micros)
    years = (datetime(y, 1, 1, tzinfo=timezone.utc) for y in range(first.year, last.year + 1))
    return [y for y in years if first < y < last] + [last]


def resume_ratings(spark: SparkSession, data_dir: str, store: str | None = None, cuts: list[datetime] | None = None) -> DataFrame:
    """Ratings going into every game, brought up to date at each of the ``cuts`` in turn.

    A batch knows the rows landed up to its cut, and rates again only from the earliest game that they change in a league.
    ``rated_in`` tells which batch last did. Passing a ``store`` again goes on after its last finished batch.
    """
    t = Inputs(spark, data_dir)
    store = store or storage.run_dir(spark, "ratings")
    cuts = yearly_cuts(t.team_log) if cuts is None else cuts
    for batch, cut in enumerate(cuts, 1):
        known = t.team_log.where(F.unix_micros("loaded_at") <= int(cut.timestamp()) * 1_000_000 + cut.microsecond)
        rating_store.rate_batch(spark, store, ingest.ingest_games(known), batch)
    return rating_store.rated_games(spark, store, len(cuts)).select("game_id", "league_id", "game_date", "home_elo", "away_elo", "rated_in")
