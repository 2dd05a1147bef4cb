"""Serving: each team's latest state, and features and Elo forecasts for tables of pairings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions.ratings import HOME_ADVANTAGE, expected_home
from courtcast.sources.schemas import FEATURES


def team_states(long: DataFrame, final: DataFrame, within_season: bool = False) -> DataFrame:
    """Per team: final rating, mean margin of the last 5 and 10 games (latest included, across
    seasons), win rate over its latest season so far, that season and the last game date.

    With ``within_season``, margins count the latest season's games only, as in the training features.

    One window and one aggregate share the ``team_id`` partitioning.
    """
    order = F.struct("game_date", "game_id")
    w_all = Window.partitionBy("team_id")
    w_desc = Window.partitionBy("team_id").orderBy(F.desc("game_date"), F.desc("game_id"))
    rows = long.select(
        "team_id",
        "game_date",
        "season",
        "won",
        "point_diff",
        F.row_number().over(w_desc).alias("back"),
        F.max_by("season", order).over(w_all).alias("latest_season"),
    )
    counts = (F.col("season") == F.col("latest_season")) if within_season else F.lit(True)
    s = rows.groupBy("team_id").agg(
        F.avg(F.when(counts & (F.col("back") <= 5), F.col("point_diff"))).alias("roll_pdiff_5"),
        F.avg(F.when(counts & (F.col("back") <= 10), F.col("point_diff"))).alias("roll_pdiff_10"),
        F.avg(F.when(F.col("season") == F.col("latest_season"), F.col("won"))).alias("win_pct_std"),
        F.max("latest_season").alias("season"),
        F.max("game_date").alias("last_game_date"),
    )
    return s.join(final.select("team_id", "elo"), "team_id", "left").select(
        "team_id", "elo", "roll_pdiff_5", "roll_pdiff_10", "win_pct_std", "season", "last_game_date"
    )


def matchup_features(
    matchups: DataFrame,
    states: DataFrame,
    current: DataFrame,
    default_rest: int = 2,
    games_last_7: float = 3.0,
) -> DataFrame:
    """The sixteen model features of each requested pairing, from both teams' latest states.

    Pairings naming the same team twice, or a team without history, get NULL features
    and a reason instead of failing the job.
    """
    st = states.select("team_id", "elo", "roll_pdiff_5", "roll_pdiff_10", "win_pct_std")
    cur = current.select("team_id", F.col("lineup_strength").alias("roster_strength"))
    side = st.join(cur, "team_id", "left").withColumn("known", F.lit(True))

    def pref(df: DataFrame, s: str) -> DataFrame:
        return df.select([F.col(c).alias(f"{s}_{c}") for c in df.columns])

    m = matchups.join(pref(side, "home"), "home_team_id", "left").join(pref(side, "away"), "away_team_id", "left")
    same = F.col("home_team_id") == F.col("away_team_id")
    unknown = F.col("home_known").isNull() | F.col("away_known").isNull()
    reason = F.when(same, F.lit("same_team")).when(unknown, F.lit("unknown_team"))
    m = m.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    cols = {}
    for s in ("home", "away"):
        rest = F.coalesce(F.col(f"{s}_rest_days"), F.lit(default_rest)).cast("int")
        cols[f"{s}_elo"] = F.col(f"{s}_elo")
        cols[f"{s}_rest_days"] = rest
        cols[f"{s}_is_b2b"] = (rest == 1).cast("double")
        cols[f"{s}_games_last_7"] = F.lit(float(games_last_7))
        cols[f"{s}_roll_pdiff_5"] = F.col(f"{s}_roll_pdiff_5")
        cols[f"{s}_roll_pdiff_10"] = F.col(f"{s}_roll_pdiff_10")
        cols[f"{s}_win_pct_std"] = F.col(f"{s}_win_pct_std")
        cols[f"{s}_roster_strength"] = F.col(f"{s}_roster_strength")
    out = [F.when(ok, cols[f]).alias(f) for f in FEATURES]
    return m.select("pairing_id", "home_team_id", "away_team_id", "reason", *out)


def matchup_elo(features: DataFrame, home_adv: float = HOME_ADVANTAGE) -> DataFrame:
    """Elo home-win probability of each pairing from the teams' final ratings."""
    return features.select("pairing_id", "reason", expected_home("home_elo", "away_elo", home_adv).alias("p_elo"))
