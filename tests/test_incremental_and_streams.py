"""Resumable batch ingest and streaming upserts end where a single batch ingest ends."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

import pyarrow.parquet as pq
from pyspark.sql.types import LongType, StringType, StructField, StructType

from courtcast.operators import ingest
from courtcast.plans import ingest as ingest_jobs
from courtcast.sources import schemas
from courtcast.sources.tables import read_table
from courtcast.streaming.upsert import ChangeTable
from oracle_check import compare


def as_pandas(df):
    return df.toPandas()


def same_rows(a, b):
    return compare(a, as_pandas(b), tol=1e-9) == []


def split_into_files(src: str, folder: str, name: str, parts: int, seed: int) -> str:
    """Copy a landed table into ``parts`` files of randomly dealt rows under ``folder/feed``; returns that folder."""
    table = pq.read_table(src)
    rng = random.Random(seed)
    deal = [rng.randrange(parts) for _ in range(table.num_rows)]
    os.makedirs(f"{folder}/feed", exist_ok=True)
    for i in range(parts):
        idx = [j for j, d in enumerate(deal) if d == i]
        pq.write_table(table.take(idx), f"{folder}/feed/{name}-{i:03d}.parquet", coerce_timestamps="us")
    return f"{folder}/feed"


def test_late_rows_are_ignored_unless_refreshed(spark, scratch):
    import datetime as dt

    t0, t1 = dt.datetime(2024, 1, 2), dt.datetime(2024, 2, 1)
    # Made-up log: the away side of game 2 lands after its season was first stored.
    rows = [
        ("0000000001", "2024-01-01", "2023-24", 1, 10, "AAA vs. BBB", 100, t0),
        ("0000000001", "2024-01-01", "2023-24", 1, 20, "BBB @ AAA", 90, t0),
        ("0000000002", "2024-01-01", "2023-24", 1, 30, "CCC vs. DDD", 100, t0),
        ("0000000002", "2024-01-01", "2023-24", 1, 40, "DDD @ CCC", 101, t1),
    ]
    log = spark.createDataFrame(rows, schemas.TEAM_LOG)
    micros = [int(t0.replace(tzinfo=dt.timezone.utc).timestamp() * 1e6), int(t1.replace(tzinfo=dt.timezone.utc).timestamp() * 1e6)]
    kept = ingest_jobs.resume_game_ingest(spark, log, f"{scratch}/x", micros)
    assert [r.game_id for r in kept.collect()] == ["0000000001"]
    refreshed = ingest_jobs.resume_game_ingest(spark, log, f"{scratch}/y", micros, refresh=["2023-24"])
    assert sorted(r.game_id for r in refreshed.collect()) == ["0000000001", "0000000002"]


def test_a_replayed_batch_changes_nothing(spark, scratch):
    schema = StructType([StructField("id", LongType()), StructField("value", StringType())])
    table = ChangeTable(f"{scratch}/t", schema, ["id"])
    batch = lambda *rows: spark.createDataFrame(rows, schema)
    current = lambda: sorted((r.id or 0, r.value) for r in table.read(spark).collect())
    assert current() == []
    table.upsert(batch((1, "a"), (2, "b"), (None, "n")), 0)
    # Batch 1 stops after a part of its rows and is replayed as a whole.
    table.upsert(batch((2, "c")), 1)
    table.upsert(batch((2, "c"), (3, None)), 1)
    expected = [(0, "n"), (1, "a"), (2, "c"), (3, None)]
    assert current() == expected
    table.upsert(batch((1, None), (4, "d")), 2)
    assert current() == [(0, "n"), (1, None), (2, "c"), (3, None), (4, "d")]
    assert len(glob.glob(f"{scratch}/t/changes/batch=2/*.parquet")) <= spark.sparkContext.defaultParallelism


def test_refresh_that_leaves_no_games_empties_the_league_season(spark, scratch):
    import datetime as dt

    t0, t1 = dt.datetime(2024, 1, 2), dt.datetime(2024, 2, 1)
    # Made-up log: a clean game, then a late third side that makes it unpaired.
    rows = [
        ("0000000001", "2024-01-01", "2023-24", 1, 10, "AAA vs. BBB", 100, t0),
        ("0000000001", "2024-01-01", "2023-24", 1, 20, "BBB @ AAA", 90, t0),
        ("0000000001", "2024-01-01", "2023-24", 1, 30, "CCC @ AAA", 95, t1),
    ]
    log = spark.createDataFrame(rows, schemas.TEAM_LOG)
    micros = [int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1e6) for t in (t0, t1)]
    store = f"{scratch}/z"
    first = ingest_jobs.resume_game_ingest(spark, log, store, micros[:1])
    assert first.count() == 1
    after = ingest_jobs.resume_game_ingest(spark, log, store, micros, refresh=["2023-24"])
    assert after.count() == 0
