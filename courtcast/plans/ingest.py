"""Ingest jobs: landed logs -> validated games, player box scores and consensus odds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import ingest, market, reports
from courtcast.plans.inputs import Inputs
from courtcast.sources import incremental, schemas, storage
from courtcast.sources.tables import read_csv


def ingest_games(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Ingest the team log: quarantine, report and write; returns the written games.

    A game is kept if it is paired, scored and not tied. ``strict`` fails on a report row that is not ok.
    """
    return run_game_ingest(spark, Inputs(spark, data_dir).team_log, storage.run_dir(spark, "ingest_games"), strict)


def run_game_ingest(
    spark: SparkSession,
    team_log: DataFrame,
    out_dir: str,
    strict: bool = False,
    expected_games: int = 1230,
) -> DataFrame:
    """Full ingest job: validate, quarantine, and write games partitioned by season.

    Only the seasons present in this batch are overwritten (dynamic partition
    overwrite). The report, quarantine and games come from one classification.
    Returns the written games.
    """
    storage.write_parquet(ingest.classify_games(team_log), f"{out_dir}/classified")
    classified = spark.read.parquet(f"{out_dir}/classified")
    report = ingest.game_quality_report(classified, expected_games)
    storage.write_parquet(report, f"{out_dir}/report")
    report = spark.read.parquet(f"{out_dir}/report")
    if strict:
        ingest.require_ok(report, "game ingest", f"{out_dir}/report")
    storage.write_parquet(ingest.quarantined_games(classified), f"{out_dir}/quarantine")
    games = ingest.games_from_classified(classified)
    storage.write_parquet(games, f"{out_dir}/games", ["season"], dynamic=True)
    return storage.read_parquet(spark, f"{out_dir}/games", schemas.GAMES)


def run_player_ingest(spark: SparkSession, player_log: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Full player ingest job: report, quarantine NULL-id rows, write player_stats partitioned by season."""
    report = ingest.player_quality_report(player_log)
    storage.write_parquet(report, f"{out_dir}/report")
    report = spark.read.parquet(f"{out_dir}/report")
    if strict:
        ingest.require_ok(report, "player ingest", f"{out_dir}/report")
    storage.write_parquet(ingest.quarantined_players(player_log), f"{out_dir}/quarantine")
    stats = ingest.ingest_players(player_log)
    storage.write_parquet(stats, f"{out_dir}/player_stats", ["season"], dynamic=True)
    return storage.read_parquet(spark, f"{out_dir}/player_stats", schemas.PLAYER_STATS)


def run_odds_ingest(spark: SparkSession, quotes: DataFrame, home_flags: DataFrame, games: DataFrame, out_dir: str):
    """Full odds job: write the odds table and its coverage report; returns (odds, coverage)."""
    storage.write_parquet(market.consensus_odds(quotes, home_flags), f"{out_dir}/odds")
    odds = storage.read_parquet(spark, f"{out_dir}/odds", schemas.ODDS)
    coverage = market.odds_coverage(games, odds)
    storage.write_parquet(coverage, f"{out_dir}/coverage")
    return odds, spark.read.parquet(f"{out_dir}/coverage")


def ingest_players(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Ingest the player log: quarantine, report and write; returns the written rows, one per (game_id, player_id)."""
    return run_player_ingest(spark, Inputs(spark, data_dir).player_log, storage.run_dir(spark, "ingest_players"), strict)


def ingest_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one consensus market row per game with a valid quote, and the coverage of games; returns the odds."""
    t = Inputs(spark, data_dir)
    odds, _ = run_odds_ingest(spark, t.raw("quotes"), t.raw("home_flags"), t.games, storage.run_dir(spark, "ingest_odds"))
    return odds


def _checked(spark: SparkSession, report: DataFrame, what: str, strict: bool) -> DataFrame:
    """The report; in strict mode it is written first, and a row that is not ok fails the run."""
    if not strict:
        return report
    path = storage.run_dir(spark, "validation")
    storage.write_parquet(report, path)
    report = storage.read_parquet(spark, path, report.schema)
    ingest.require_ok(report, what, path)
    return report


def validate_games(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Per league-season quality report of the team log. ``strict`` fails if a row is not ok."""
    return _checked(spark, ingest.game_quality_report(Inputs(spark, data_dir).classified), "team log", strict)


def validate_players(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Per league-season quality report of the player log. ``strict`` fails if a row is not ok."""
    return _checked(spark, ingest.player_quality_report(Inputs(spark, data_dir).player_log), "player log", strict)


def unpaired_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game ids that cannot be paired into one home and one away side, with the reason."""
    return ingest.unpaired_games(Inputs(spark, data_dir).classified)


def season_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season dimension 2004-05 .. 2025-26 with disrupted flags and ingested games per season."""
    return reports.season_calendar(spark, Inputs(spark, data_dir).games)


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, player rows and distinct players per season, plus an all-seasons row."""
    t = Inputs(spark, data_dir)
    return reports.ingest_summary(t.games, t.players)


def odds_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ingested games that have a consensus market row."""
    t = Inputs(spark, data_dir)
    return market.odds_coverage(t.games, t.odds)


def quote_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid quote oriented to home and away with implied probabilities and margin."""
    t = Inputs(spark, data_dir)
    return market.quote_probabilities(t.raw("quotes"), t.raw("home_flags"))


def join_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games whose home flags name more than one home team."""
    return market.home_flag_conflicts(Inputs(spark, data_dir).raw("home_flags"))


def market_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning profit per unit at each game's consensus lines."""
    return market.market_payouts(Inputs(spark, data_dir).odds)


def resume_game_ingest(
    spark: SparkSession,
    team_log: DataFrame,
    store: str,
    cuts_micros: list[int],
    refresh: list[str] | tuple = (),
) -> DataFrame:
    """Incremental game ingest over ascending cut times; returns the stored games.

    Batch i holds the landed rows with ``loaded_at <= cut_i``. Each league-season
    is cleaned once, by ``ingest_games``' rules, from the first batch that has
    rows of it; later batches skip it unless its season is in ``refresh``.
    """
    incremental.run_batches(spark, team_log, store, ingest.ingest_games, cuts_micros, refresh)
    return incremental.read_store(spark, store, schemas.GAMES)


def resume_player_ingest_job(
    spark: SparkSession,
    player_log: DataFrame,
    store: str,
    cuts_micros: list[int],
    refresh: list[str] | tuple = (),
) -> DataFrame:
    """Incremental player ingest over ascending cut times; returns the stored player rows."""
    incremental.run_batches(spark, player_log, store, ingest.ingest_players, cuts_micros, refresh)
    return incremental.read_store(spark, store, schemas.PLAYER_STATS)


def resume_ingest(
    spark: SparkSession,
    data_dir: str,
    n_batches: int = 4,
    refresh: list[str] | tuple = (),
    store: str | None = None,
) -> DataFrame:
    """Game ingest in ``n_batches`` landing-time batches, evenly cut between the first and last landing.

    The store defaults to a new folder under the shared checkpoint root.
    """
    log = Inputs(spark, data_dir).team_log
    cuts = incremental.even_cuts(log, "loaded_at", n_batches)
    store = store or storage.run_dir(spark, "resume_ingest")
    return resume_game_ingest(spark, log, store, cuts, refresh)


def resume_player_ingest(
    spark: SparkSession,
    data_dir: str,
    n_batches: int = 4,
    refresh: list[str] | tuple = (),
    store: str | None = None,
) -> DataFrame:
    """Player ingest in ``n_batches`` landing-time batches, evenly cut between the first and last landing."""
    log = Inputs(spark, data_dir).player_log
    cuts = incremental.even_cuts(log, "loaded_at", n_batches)
    store = store or storage.run_dir(spark, "resume_player_ingest")
    return resume_player_ingest_job(spark, log, store, cuts, refresh)


def ingest_odds_csv(spark: SparkSession, quotes_path: str, home_flags_path: str) -> DataFrame:
    """Consensus odds from a quote feed and home-flag file landed as CSV with header rows.

    Columns are bound by header name, so their order may differ and extra columns are ignored.
    """
    quotes = read_csv(spark, quotes_path, "quotes")
    flags = read_csv(spark, home_flags_path, "home_flags")
    return market.consensus_odds(quotes, flags)
