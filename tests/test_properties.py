"""Randomised properties: ingest ignores row order and exact repeats; later games never change earlier features."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtcast.operators import elo, features, ingest
from courtcast.sources import schemas

T0 = dt.datetime(2024, 1, 2)

side = st.tuples(
    st.integers(1, 4),  # game number
    st.integers(10, 14),  # team
    st.booleans(),  # away side?
    st.one_of(st.none(), st.integers(80, 90)),  # points, sometimes missing
    st.integers(0, 3),  # landing delay in days
)


def as_log(spark, sides):
    rows = [
        (f"{g:010d}", "2024-01-01", "2023-24", 1, t, "AAA @ BBB" if away else "AAA vs. BBB", pts, T0 + dt.timedelta(days=d))
        for g, t, away, pts, d in sides
    ]
    return spark.createDataFrame(rows, schemas.TEAM_LOG)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(side, min_size=1, max_size=12), st.randoms(use_true_random=False))
def test_ingest_ignores_order_and_exact_repeats(spark, sides, rnd):
    base = rows_of(ingest.ingest_games(as_log(spark, sides)))
    shuffled = list(sides) + [sides[0]]
    rnd.shuffle(shuffled)
    again = rows_of(ingest.ingest_games(as_log(spark, shuffled).repartition(3)))
    assert base == again


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3), st.integers(70, 120), st.integers(70, 120)),
                min_size=4, max_size=10))
def test_later_games_never_change_earlier_features(spark, games):
    rows = []
    for i, (h, a, hp, ap) in enumerate(games):
        if h == a or hp == ap:
            continue
        rows.append((f"{i:04d}", dt.date(2024, 1, 1) + dt.timedelta(days=i), "2023-24", 1, 10 + h, 10 + a, hp, ap,
                     int(hp > ap)))
    if len(rows) < 2:
        return
    full = spark.createDataFrame(rows, schemas.GAMES)
    cut = spark.createDataFrame(rows[:-1], schemas.GAMES)

    def feats(g):
        f = features.team_form(features.team_long(g)).select("game_id", "team_id", "rest_days", "games_last_7",
                                                             "roll_pdiff_5", "win_pct_std")
        e = elo.elo_ledger(g).select("game_id", "home_elo", "away_elo")
        return rows_of(f.join(e, "game_id").filter(F.col("game_id") != rows[-1][0]))

    assert feats(full) == feats(cut)
    mean = elo.final_ratings(elo.elo_ledger(full)).agg(F.avg("elo")).first()[0]
    assert abs(mean - 1500.0) < 1e-9
