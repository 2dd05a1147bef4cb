"""Ingest jobs do all their steps, repeat without change, and don't depend on how tables are laid out in files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtcast.operators import ingest as steps
from courtcast.operators import learners
from courtcast.plans import ingest
from courtcast.sources import schemas
from courtcast.sources.tables import read_csv, read_table


def rows(df):
    return sorted(map(str, df.collect()))


def log(spark, games):
    """Made-up team log; each game is (id, season, day it landed)."""
    out = []
    for i, (game, season, landed) in enumerate(games):
        day, at = f"{season[:4]}-12-{i + 1:02d}", dt.datetime(2024, 1, landed)
        out += [(game, day, season, 1, 5, "AAA vs. BBB", 90 + i, at), (game, day, season, 1, 6, "BBB @ AAA", 80, at)]
    return spark.createDataFrame(out, schemas.TEAM_LOG)


def test_game_ingest_writes_its_tables_and_keeps_other_seasons(spark, scratch):
    first = log(spark, [("a", "2022-23", 2), ("b", "2023-24", 2)])
    half = log(spark, [("c", "2023-24", 3), ("d", "2023-24", 3)]).where("not (game_id = 'd' and team_id = 6)")
    ingest.run_game_ingest(spark, first, scratch)
    games = ingest.run_game_ingest(spark, half, scratch)
    assert {r.game_id for r in games.collect()} == {"a", "c"}
    assert {r.game_id for r in spark.read.parquet(f"{scratch}/quarantine").collect()} == {"d"}
    assert {r.season for r in spark.read.parquet(f"{scratch}/report").collect()} == {"2023-24"}
    unscored = half.withColumn("pts", F.when(F.col("team_id") == 5, F.col("pts")))
    with pytest.raises(ValueError, match="1 league-seasons"):
        ingest.run_game_ingest(spark, unscored, scratch, strict=True)


def test_strict_validation_fails_on_a_bad_report(spark, small_dir):
    report = ingest.validate_players(spark, small_dir)
    assert report.where("not ok").count() > 0
    with pytest.raises(ValueError, match="league-seasons"):
        ingest.validate_players(spark, small_dir, strict=True)


def test_constant_features_do_not_vary(spark):
    frame = spark.createDataFrame([("s1", 0.1, 1e9 + i, None if i else 4.0) for i in range(7)], "season string, c double, x double, m double")
    groups = spark.createDataFrame([("s2", "s1")], "test_season string, season string")
    stats = {r.feature: r for r in learners.feature_stats(frame, groups, ["c", "x", "m"]).collect()}
    assert (stats["c"].mean, stats["c"].std) == (0.1, 0.0) and (stats["m"].mean, stats["m"].std) == (4.0, 0.0)
    assert stats["x"].std == pytest.approx(2.0) and stats["x"].median == 1e9 + 3


def test_csv_values_of_another_type_are_missing(spark, scratch):
    path, names = f"{scratch}/quotes.csv", [f.name for f in schemas.QUOTES]
    row = {"price1": "N/A", "price2": "-120", "game_id": "7"}
    with open(path, "w") as f:
        f.write(",".join(reversed(names)) + "\n" + ",".join(row.get(n, "") for n in reversed(names)) + "\n")
    row = read_csv(spark, path, "quotes").first()
    assert (row.price1, row.price2, row.game_id) == (None, -120.0, 7)
