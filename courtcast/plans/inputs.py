"""Lazily built inputs shared by the jobs of one run; only the list of seasons and the number of quotes are found at once."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import backtest, elo, ingest, market
from courtcast.sources.tables import read_table


class Inputs:
    """The landed tables of ``data_dir`` and the cleaned tables derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def team_log(self) -> DataFrame:
        return self.raw("team_log")

    @cached_property
    def classified(self) -> DataFrame:
        return ingest.classify_games(self.team_log)

    @cached_property
    def games(self) -> DataFrame:
        return ingest.games_from_classified(self.classified)

    @cached_property
    def player_log(self) -> DataFrame:
        return self.raw("player_log")

    @cached_property
    def players(self) -> DataFrame:
        return ingest.ingest_players(self.player_log)

    @cached_property
    def odds(self) -> DataFrame:
        return market.consensus_odds(self.raw("quotes"), self.raw("home_flags"))

    @cached_property
    def teams(self) -> DataFrame:
        return self.raw("teams")

    @cached_property
    def matchups(self) -> DataFrame:
        return self.raw("matchups")

    @cached_property
    def ledger(self) -> DataFrame:
        return elo.elo_ledger(self.games)

    @cached_property
    def seasons(self) -> list[str]:
        return backtest.season_list(self.games)

    def folds(self, min_train: int = 3) -> DataFrame:
        return backtest.season_folds(self.spark, self.seasons, min_train)

    def test_seasons(self, min_train: int = 3) -> list[str]:
        return [t for _, t, _ in backtest.fold_plan(self.seasons, min_train)]

    def elo_forecast(self, min_train: int = 3) -> DataFrame:
        return backtest.elo_forecast(self.ledger, self.test_seasons(min_train))
