"""Bookmaker markets: consensus odds per game and flat-stake bets against them.

Consensus plan: quotes and home flags are dealt by game to as many tasks as the number
of quotes asks for, so a task's memory doesn't grow with the tables. The sums per (game,
book, priced team), the join to home teams and the per-book and per-game aggregates all
keep that partitioning, so quotes are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions import odds as fo
from courtcast.functions import scoring
from courtcast.functions.dates import utc_date

DEFAULT_THRESHOLDS = [0.0, 0.02, 0.05, 0.08, 0.10]
#: Quotes that a task sums and orients, on average.
QUOTES_PER_TASK = 500_000


def quote_tasks(quotes: DataFrame) -> int:
    """Number of tasks for the quotes of a table, so that each task's share stays the same size as the table grows."""
    return 1 + quotes.count() // QUOTES_PER_TASK


def home_teams(home_flags: DataFrame) -> DataFrame:
    """A game's home team: the smallest team flagged home; games without a home flag are absent."""
    return (
        home_flags.filter(F.col("is_home") == "t")
        .groupBy("game_id")
        .agg(F.min("team_id").alias("home_team_id"))
    )


def home_flag_conflicts(home_flags: DataFrame) -> DataFrame:
    """Games whose home flags name more than one home team (exact repeats alone never qualify)."""
    per_team = (
        home_flags.filter(F.col("is_home") == "t")
        .groupBy("game_id", "team_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    g = per_team.groupBy("game_id").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_teams"),
        F.sort_array(F.collect_list("team_id")).alias("teams"),
        F.min("team_id").alias("chosen"),
    )
    return g.filter(F.col("n_teams") > 1)


def _valid(q: DataFrame) -> DataFrame:
    return q.filter(fo.valid_price("price1") & fo.valid_price("price2"))


def quote_sums(quotes: DataFrame) -> DataFrame:
    """Valid quotes summed per (game, book, priced team): raw implied probabilities of both prices and rows."""
    return (
        _valid(quotes)
        .groupBy("game_id", "book_name", "team_id")
        .agg(
            F.sum(fo.implied_probability("price1")).alias("s1"),
            F.sum(fo.implied_probability("price2")).alias("s2"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def consensus_from_sums(sums: DataFrame, home_flags: DataFrame) -> DataFrame:
    """Consensus market rows from ``quote_sums`` rows: orient to the home team, average, remove the margin."""
    oriented = sums.join(home_teams(home_flags), "game_id").select(
        "game_id",
        "book_name",
        "n",
        F.when(F.col("team_id") == F.col("home_team_id"), F.col("s1")).otherwise(F.col("s2")).alias("sh"),
        F.when(F.col("team_id") == F.col("home_team_id"), F.col("s2")).otherwise(F.col("s1")).alias("sa"),
    )
    per_book = oriented.groupBy("game_id", "book_name").agg(
        F.sum("sh").alias("sh"), F.sum("sa").alias("sa"), F.sum("n").alias("n")
    )
    g = per_book.groupBy("game_id").agg(
        (F.sum("sh") / F.sum("n")).alias("h"),
        (F.sum("sa") / F.sum("n")).alias("a"),
        F.count(F.lit(1)).alias("n_books"),
    )
    return g.select(
        fo.padded_game_id("game_id").alias("game_id"),
        fo.fair_probability("h", "a").alias("market_p_home"),
        fo.american_line("h").alias("home_ml"),
        fo.american_line("a").alias("away_ml"),
        "n_books",
    )


def consensus_odds(quotes: DataFrame, home_flags: DataFrame) -> DataFrame:
    """One market row per game with a valid quote: margin-free home probability, consensus lines, books.

    Means are over quote rows (a repeated quote counts each time), books are distinct
    names as written, and the margin is removed after averaging.
    """
    tasks = quote_tasks(quotes)
    return consensus_from_sums(quote_sums(quotes.repartition(tasks, "game_id")), home_flags.repartition(tasks, "game_id"))


def quote_probabilities(quotes: DataFrame, home_flags: DataFrame) -> DataFrame:
    """Each valid quote oriented to home and away, with implied probabilities and the book's margin."""
    q = _valid(quotes).join(home_teams(home_flags), "game_id")
    is_home = F.col("team_id") == F.col("home_team_id")
    hp = F.when(is_home, F.col("price1")).otherwise(F.col("price2"))
    ap = F.when(is_home, F.col("price2")).otherwise(F.col("price1"))
    out = q.select("game_id", "book_name", "quoted_at", hp.alias("home_price"), ap.alias("away_price"))
    out = out.withColumn("p_home_raw", fo.implied_probability("home_price")).withColumn(
        "p_away_raw", fo.implied_probability("away_price")
    )
    return out.withColumn("overround", F.col("p_home_raw") + F.col("p_away_raw") - F.lit(1.0))


def odds_coverage(games: DataFrame, odds: DataFrame) -> DataFrame:
    """Games with a market row, their share, and the mean market probability over all market rows."""
    played = games.select("game_id", F.lit(1).alias("is_game"))
    both = played.join(odds.select("game_id", "market_p_home", F.lit(1).alias("has_odds")), "game_id", "full")
    out = both.agg(
        F.count("is_game").alias("n_games"),
        F.count_if(F.col("is_game").isNotNull() & F.col("has_odds").isNotNull()).alias("n_with_odds"),
        F.avg("market_p_home").alias("mean_market_p_home"),
    )
    return out.select(
        "n_games",
        "n_with_odds",
        F.when(F.col("n_games") > 0, F.col("n_with_odds") / F.col("n_games")).alias("share"),
        "mean_market_p_home",
    )


def market_payouts(odds: DataFrame) -> DataFrame:
    """Profit of a one-unit winning bet at each game's consensus home and away lines."""
    return odds.select(
        "game_id",
        "home_ml",
        "away_ml",
        fo.winning_profit("home_ml").alias("home_profit"),
        fo.winning_profit("away_ml").alias("away_profit"),
    )


def market_overlap(predictions: DataFrame, odds: DataFrame) -> DataFrame:
    """Forecasts of games that have a market row."""
    p = predictions.select("game_id", "season", "home_win", "p")
    return p.join(odds, "game_id", "inner").select(
        "game_id", "season", "home_win", "p", "market_p_home", "home_ml", "away_ml", "n_books"
    )


def _check_threshold(t: float) -> None:
    if t < 0:
        raise ValueError(f"edge threshold must be non-negative, got {t}")


def _bets(overlap: DataFrame, threshold, stake: float) -> DataFrame:
    home_edge = F.col("p") - F.col("market_p_home")
    away_edge = (F.lit(1.0) - F.col("p")) - (F.lit(1.0) - F.col("market_p_home"))
    side = F.when(home_edge > threshold, F.lit("home")).when(away_edge > threshold, F.lit("away"))
    b = overlap.withColumn("side", side).withColumn(
        "edge", F.when(F.col("side") == "home", home_edge).otherwise(away_edge)
    )
    line = F.when(F.col("side") == "home", F.col("home_ml")).otherwise(F.col("away_ml"))
    won = F.when(F.col("side") == "home", F.col("home_win")).otherwise(F.lit(1) - F.col("home_win"))
    bad_line = F.abs(line) < 100
    profit = (
        F.when(bad_line, F.raise_error(F.lit("backed American price must have absolute value >= 100")))
        .when(won == 1, fo.winning_profit(line, stake))
        .otherwise(F.lit(-float(stake)))
    )
    return b.withColumn("won", F.when(F.col("side").isNotNull(), won.cast("int"))).withColumn(
        "profit", F.when(F.col("side").isNotNull(), profit)
    )


def bet_ledger(overlap: DataFrame, edge_threshold: float = 0.0, stake: float = 1.0) -> DataFrame:
    """Flat-stake bets where the model beats the market by more than the threshold, with each bet's profit.

    A backed line with |price| < 100 fails the job, even for a losing bet.
    """
    _check_threshold(edge_threshold)
    b = _bets(overlap, F.lit(float(edge_threshold)), stake)
    return b.filter(F.col("side").isNotNull()).select("game_id", "side", "edge", "won", "profit")


def _summary(bets: DataFrame, by: list[str], stake: float) -> DataFrame:
    placed = F.col("side").isNotNull()
    g = bets.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_games"),
        F.count_if(placed).alias("n_bets"),
        F.avg(F.when(placed, F.col("won"))).alias("win_rate"),
        F.coalesce(F.sum(F.when(placed, F.col("profit"))), F.lit(0.0)).alias("total_profit"),
    )
    staked = F.col("n_bets").cast("double") * F.lit(float(stake))
    return g.select(
        *by,
        "n_games",
        "n_bets",
        F.when(F.col("n_games") > 0, F.col("n_bets") / F.col("n_games")).alias("bet_rate"),
        "win_rate",
        "total_profit",
        staked.alias("total_staked"),
        F.when(F.col("n_bets") > 0, F.col("total_profit") / staked).alias("roi"),
    )


def edge_sweep(
    overlap: DataFrame, thresholds: list[float] | None = None, stake: float = 1.0
) -> DataFrame:
    """The betting record at several thresholds from one pass over the overlap.

    The overlap rows are fanned out over the (parameter-sized) threshold list; with no
    overlap every threshold still gets a row with zero counts and NULL rates.
    """
    ts = [float(t) for t in (thresholds if thresholds is not None else DEFAULT_THRESHOLDS)]
    for t in ts:
        _check_threshold(t)
    arr = F.array(*[F.lit(t) for t in ts])
    fanned = overlap.select("*", F.explode(arr).alias("edge_threshold"))
    s = _summary(_bets(fanned, F.col("edge_threshold"), stake), ["edge_threshold"], stake)
    spark = overlap.sparkSession
    grid = spark.createDataFrame([(t,) for t in ts], "edge_threshold double")
    full = F.broadcast(grid).join(s, "edge_threshold", "left")
    return full.select(
        "edge_threshold",
        F.coalesce("n_games", F.lit(0)).cast("long").alias("n_games"),
        F.coalesce("n_bets", F.lit(0)).cast("long").alias("n_bets"),
        "bet_rate",
        "win_rate",
        F.coalesce("total_profit", F.lit(0.0)).alias("total_profit"),
        F.coalesce("total_staked", F.lit(0.0)).alias("total_staked"),
        "roi",
    )


def bet_summary(overlap: DataFrame, edge_threshold: float = 0.0, stake: float = 1.0) -> DataFrame:
    """Games, bets, bet rate, win rate, profit, amount staked and ROI at one threshold."""
    return edge_sweep(overlap, [edge_threshold], stake)


def model_vs_market(overlap: DataFrame, eps: float = scoring.EPS) -> DataFrame:
    """Model and market log loss on the same games, and whether the market's is strictly lower."""
    g = overlap.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(scoring.log_loss_term("home_win", "p", eps)).alias("model_log_loss"),
        F.avg(scoring.log_loss_term("home_win", "market_p_home", eps)).alias("market_log_loss"),
    )
    return g.select(
        "n", "model_log_loss", "market_log_loss", (F.col("market_log_loss") < F.col("model_log_loss")).alias("market_better")
    )


def closing_line_report(forecasts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Bets on the opening market, and whether they got better odds than the market's last ones.

    ``forecasts`` has game_id, game_date, season, home_win and p; ``quotes`` has ``quote_probabilities`` rows. Quotes of later days
    than the game's don't count. Each book's first quotes of a game open the market and its last ones close it. One unit goes
    on the side that the forecast rates higher than the opening market. One row per season, and one for all (season NULL).
    """
    # Rows of one moment are summed before anything is joined, so a busy book is small by then.
    moment = quotes.groupBy("game_id", "book_name", "quoted_at").agg(
        F.struct(F.sum("p_home_raw").alias("h"), F.sum("p_away_raw").alias("a"), F.count(F.lit(1)).alias("n")).alias("s")
    )
    games = forecasts.select("game_id", "game_date", "season", "home_win", "p")
    timely = moment.withColumn("game_id", fo.padded_game_id("game_id")).join(games, "game_id").where(utc_date("quoted_at") <= F.col("game_date"))
    book = timely.groupBy("game_id", "season", "home_win", "p", "book_name").agg(
        F.min_by("s", "quoted_at").alias("opening"), F.max_by("s", "quoted_at").alias("closing")
    )
    mean = lambda end, side: (F.sum(f"{end}.{side}") / F.sum(f"{end}.n")).alias(f"{end}_{side}")
    market = book.groupBy("game_id", "season", "home_win", "p").agg(*[mean(end, side) for end in ("opening", "closing") for side in "ha"])
    fair = F.col("opening_h") / (F.col("opening_h") + F.col("opening_a"))
    home, bet = F.col("p") > fair, F.col("p") != fair
    backed = lambda end: F.when(home, F.col(f"{end}_h")).otherwise(F.col(f"{end}_a"))
    won = home == (F.col("home_win") == 1)
    # Odds are one over the raw probability, so the opening odds over the closing ones are the reverse of these.
    bets = market.select(
        "season", bet.alias("bet"), F.when(bet, won.cast("int")).alias("won"),
        F.when(bet, F.when(won, 1 / backed("opening") - 1).otherwise(-1.0)).alias("profit"),
        F.when(bet, backed("closing") / backed("opening") - 1).alias("clv"),
    )
    total = bets.groupingSets([["season"], []], "season").agg(
        F.count(F.lit(1)).alias("n_games"), F.count_if("bet").alias("n_bets"), F.avg("won").alias("win_rate"),
        F.avg("profit").alias("roi"), F.avg("clv").alias("mean_clv"), F.avg((F.col("clv") > 1e-9).cast("int")).alias("beat_close"),
    )
    return total.withColumnRenamed("season", "test_season")


def bookmaker_scores(games: DataFrame, quotes: DataFrame) -> DataFrame:
    """How well each bookmaker's last quotes before the game forecast it, and what margin they charge.

    ``quotes`` has ``quote_probabilities`` rows; those of later days than the game's don't count. Names that differ only in case
    or in spaces around them are one bookmaker. ``market_log_loss`` is that of the mean forecast of all bookmakers on the same
    games. Rank 1 beats it by most.
    """
    book = F.lower(F.trim("book_name")).alias("book")
    # All steps up to the scores work within games, so quotes and games are dealt by game once.
    tasks = quote_tasks(quotes)
    rows = quotes.select(fo.padded_game_id("game_id").alias("game_id"), book, "quoted_at", "p_home_raw", "p_away_raw").repartition(tasks, "game_id")
    moment = rows.groupBy("game_id", "book", "quoted_at").agg(
        F.struct(F.avg("p_home_raw").alias("h"), F.avg("p_away_raw").alias("a")).alias("s")
    )
    played = games.select("game_id", "game_date", "home_win").repartition(tasks, "game_id")
    timely = moment.join(played, "game_id").where(utc_date("quoted_at") <= F.col("game_date"))
    last = timely.groupBy("game_id", "home_win", "book").agg(F.max_by("s", "quoted_at").alias("s"))
    fair = last.select("game_id", "home_win", "book", fo.fair_probability("s.h", "s.a").alias("p"), (F.col("s.h") + F.col("s.a") - 1).alias("margin"))
    both = fair.withColumn("market_p", F.avg("p").over(Window.partitionBy("game_id")))
    scores = both.groupBy("book").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.avg("margin").alias("mean_margin"),
        F.avg(scoring.log_loss_term("home_win", "p")).alias("log_loss"),
        F.avg(scoring.brier_term("home_win", "p")).alias("brier"),
        F.avg(scoring.log_loss_term("home_win", "market_p")).alias("market_log_loss"),
    )
    best = Window.orderBy(F.col("log_loss") - F.col("market_log_loss"), "book")
    return scores.withColumn("rank", F.row_number().over(best))


def kelly_bankroll(overlap: DataFrame, games: DataFrame, fraction: float = 0.25) -> DataFrame:
    """Each league's bankroll from day to day, when every bet is sized by its expected gain.

    A side's full Kelly share is (q b - (1 - q)) / b for its forecast q and its profit b on a winning unit. The better side is
    backed with ``fraction`` of its share, if that is positive. Bets of one day are placed together; if they would take more than
    the whole bankroll, all are cut alike. One row per league and day with a game that has odds. The bankroll starts at 1.
    """
    if fraction <= 0:
        raise ValueError(f"the Kelly fraction must be positive, got {fraction}")
    share = lambda q, b: (q * b - (F.lit(1.0) - q)) / b
    home_profit, away_profit = fo.winning_profit("home_ml"), fo.winning_profit("away_ml")
    sides = overlap.select("game_id", "home_win", home_profit.alias("hb"), away_profit.alias("ab"), "p").select(
        "game_id", "home_win", "hb", "ab", share(F.col("p"), F.col("hb")).alias("hs"), share(1 - F.col("p"), F.col("ab")).alias("as")
    )
    home = F.col("hs") >= F.col("as")
    stake = F.lit(float(fraction)) * F.greatest("hs", "as", F.lit(0.0))
    gain = F.when(home & (F.col("home_win") == 1), F.col("hb")).when(~home & (F.col("home_win") == 0), F.col("ab")).otherwise(-1.0)
    bets = sides.select("game_id", stake.alias("stake"), (stake * gain).alias("gain"))
    day = bets.join(games.select("game_id", "league_id", "game_date"), "game_id").groupBy("league_id", "game_date").agg(
        F.count_if(F.col("stake") > 0).alias("n_bets"), F.sum("stake").alias("wanted"), F.sum("gain").alias("gain")
    )
    # A league has few days, so its running product and peak are a small window.
    so_far = Window.partitionBy("league_id").orderBy("game_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.greatest(1 + F.col("gain") / F.greatest("wanted", F.lit(1.0)), F.lit(0.0))
    run = day.withColumn("bankroll", F.product(growth).over(so_far))
    peak = F.greatest(F.max("bankroll").over(so_far), F.lit(1.0))
    return run.select("league_id", "game_date", "n_bets", F.least("wanted", F.lit(1.0)).alias("staked"), "bankroll", (1 - F.col("bankroll") / peak).alias("drawdown"))
