"""Elo ratings replayed game by game within each rating pool.

A rating update depends on both teams' whole history, so the recurrence is
serial inside a pool (a league, or a league under one parameter set). Pools are
independent, so the plan is::

    repartition(pool) -> sortWithinPartitions(pool, game_date nulls last, game_id) -> mapInArrow

Each task streams its sorted games through Arrow batches and keeps only a
``{(pool, team): rating}`` map, so memory grows with the number of teams, not
games. A pool is never split across tasks (hash repartitioning by a column is
never skew-split), which is what makes the replay exact; one pool is one task's
serial work, the inherent limit of a sequential rating system.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions.ratings import HOME_ADVANTAGE, INITIAL_RATING, K_FACTOR, SCALE
from courtcast.functions.shipping import ship_by_value

ship_by_value(__name__)

LEDGER_FIELDS = [
    ("home_elo", pa.float64()),
    ("away_elo", pa.float64()),
    ("expected", pa.float64()),
    ("multiplier", pa.float64()),
    ("change", pa.float64()),
    ("home_elo_post", pa.float64()),
    ("away_elo_post", pa.float64()),
]


def margin_multiplier(margin, winner_diff: float) -> float:
    """Margin-of-victory weight ``(margin + 3)^0.8 / (7.5 + 0.006 d)``; 1 for a missing or non-positive margin."""
    if margin is None or margin <= 0:
        return 1.0
    denom = 7.5 + 0.006 * winner_diff
    if denom <= 0:
        raise ValueError(f"margin multiplier denominator is {denom} (winner rating lead {winner_diff})")
    return (margin + 3.0) ** 0.8 / denom


def game_update(home, away, home_win, home_pts, away_pts, k=K_FACTOR, home_adv=HOME_ADVANTAGE, scale=SCALE) -> tuple[float, float, float]:
    """Expected home result, margin multiplier and rating change of one game; without both scores the margin doesn't count."""
    expected = 1.0 / (1.0 + 10.0 ** ((away - (home + home_adv)) / scale))
    multiplier = 1.0
    if home_pts is not None and away_pts is not None:
        lead = (home + home_adv) - away if home_win == 1 else away - (home + home_adv)
        multiplier = margin_multiplier(abs(home_pts - away_pts), lead)
    return expected, multiplier, k * multiplier * (home_win - expected)


def _replay_batches(batches, keys, k, home_adv, scale, initial, carry, trial):
    ratings: dict = {}
    tried: dict = {}
    trial_day = None
    for batch in batches:
        cols = {name: batch.column(name).to_pylist() for name in batch.schema.names}
        n = batch.num_rows
        nothing = [None] * n
        key_vals = [cols[c] for c in keys]
        home_ids, away_ids = cols["home_team_id"], cols["away_team_id"]
        wins = cols["home_win"]
        hp, ap = cols.get("home_pts", nothing), cols.get("away_pts", nothing)
        home_start, away_start = cols.get("home_start", nothing), cols.get("away_start", nothing)
        out = {name: [0.0] * n for name, _ in LEDGER_FIELDS}
        for i in range(n):
            pool = tuple(kv[i] for kv in key_vals)
            hk, ak = (pool, home_ids[i]), (pool, away_ids[i])
            rh = ratings.get(hk, home_start[i] or initial)
            ra = ratings.get(ak, away_start[i] or initial)
            into = ratings
            if trial and cols[trial][i]:
                day = (pool, cols["game_date"][i])
                if day != trial_day:
                    trial_day, tried = day, {}
                rh, ra, into = tried.get(hk, rh), tried.get(ak, ra), tried
            adv = home_adv if not isinstance(home_adv, str) else cols[home_adv][i]
            e, m, change = game_update(rh, ra, wins[i], hp[i], ap[i], k if not isinstance(k, str) else cols[k][i], adv, scale)
            into[hk] = rh + change
            into[ak] = ra - change
            out["home_elo"][i] = rh
            out["away_elo"][i] = ra
            out["expected"][i] = e
            out["multiplier"][i] = m
            out["change"][i] = change
            out["home_elo_post"][i] = rh + change
            out["away_elo_post"][i] = ra - change
        arrays = [batch.column(c) for c in carry] + [pa.array(out[name], t) for name, t in LEDGER_FIELDS]
        names = list(carry) + [name for name, _ in LEDGER_FIELDS]
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def elo_ledger(
    games: DataFrame,
    k: float | str = K_FACTOR,
    home_adv: float | str = HOME_ADVANTAGE,
    use_mov: bool = True,
    scale: float = SCALE,
    initial: float = INITIAL_RATING,
    by: list[str] | None = None,
    trial: str | None = None,
) -> DataFrame:
    """Per-game ledger: pre-game ratings, expected home result, multiplier, change and post-game ratings.

    ``games`` needs game_id, game_date, league_id, home_team_id, away_team_id, home_win and,
    for margin weighting, home_pts and away_pts. ``by`` adds pool columns (for example a
    parameter id or an audit cutoff); ``k`` and ``home_adv`` may name such columns. Ratings start at
    ``initial`` when a team is first seen and never reset between seasons. A replay that continues an
    earlier one has its ratings in ``home_start`` and ``away_start``.

    ``trial`` may name a boolean column. Its true rows are what-if games: they come first on their day, see each other's
    updates, and leave no trace in the ratings of any other game.
    """
    by = list(by or [])
    pool = by + ["league_id"]
    carry = list(dict.fromkeys(pool + ["game_id", "game_date", "season", "home_team_id", "away_team_id", "home_win"]))
    need = list(carry)
    need += [c for c in (k, home_adv) if isinstance(c, str) and c not in need]
    if trial:
        carry.append(trial)
        need.append(trial)
    need += [c for c in ("home_start", "away_start") if c in games.columns]
    score_cols = ["home_pts", "away_pts"] if use_mov and "home_pts" in games.columns else []
    narrow = games.select(*need, *score_cols)
    in_schema = {f.name: f for f in narrow.schema.fields}
    out_schema = ", ".join(
        [f"{c} {in_schema[c].dataType.simpleString()}" for c in carry]
        + [f"{name} double" for name, _ in LEDGER_FIELDS]
    )
    first = [F.desc(trial)] if trial else []
    ordered = narrow.repartition(*pool).sortWithinPartitions(*pool, F.col("game_date").asc_nulls_last(), *first, "game_id")

    def replay(batches):
        return _replay_batches(batches, pool, k if isinstance(k, str) else float(k), home_adv if isinstance(home_adv, str) else float(home_adv),
                               float(scale), float(initial), carry, trial)

    return ordered.mapInArrow(replay, out_schema)


def pregame_ratings(ledger: DataFrame) -> DataFrame:
    return ledger.select("game_id", "league_id", "home_elo", "away_elo")


def final_ratings(ledger: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Each team's rating after its last game, and its number of games."""
    by = list(by or [])
    sides = ledger.select(
        *by,
        "league_id",
        "game_date",
        "game_id",
        F.inline(
            F.array(
                F.struct(F.col("home_team_id").alias("team_id"), F.col("home_elo_post").alias("elo")),
                F.struct(F.col("away_team_id").alias("team_id"), F.col("away_elo_post").alias("elo")),
            )
        ),
    )
    return sides.groupBy(*by, "team_id").agg(
        F.max("league_id").alias("league_id"),
        F.max_by("elo", F.struct("game_date", "game_id")).alias("elo"),
        F.count(F.lit(1)).alias("n_games"),
    )


def mean_rating_drift(ledger: DataFrame) -> float:
    """Largest distance of a pool's mean final rating from the start value (zero-sum check)."""
    fin = final_ratings(ledger)
    row = fin.groupBy("league_id").agg(F.avg("elo").alias("m")).agg(
        F.max(F.abs(F.col("m") - F.lit(INITIAL_RATING))).alias("d")
    ).first()
    return float(row.d or 0.0) if row else 0.0

