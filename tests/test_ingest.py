"""Game and player ingest on small hand-built logs that carry every kind of dirty row."""

from __future__ import annotations

import datetime as dt

from courtcast.operators import ingest
from courtcast.sources import schemas

T0 = dt.datetime(2024, 1, 2, 8, 0)
T1 = dt.datetime(2024, 1, 20, 8, 0)


def team_log(spark, rows):
    return spark.createDataFrame(rows, schemas.TEAM_LOG)


def dirty_team_log(spark):
    # Made-up rows for the test: one clean game, a re-landed side, a neutral site, both sides home,
    # a missing side, a tie, a NULL score, an exact repeat, stray spaces and three date formats.
    rows = [
        ("0000000001", "2024-01-01", "2023-24", 1, 10, "AAA vs. BBB", 110, T0),
        ("0000000001", "2024-01-01", "2023-24", 1, 20, "BBB @ AAA", 100, T0),
        ("0000000001", "2024-01-01", "2023-24", 1, 20, "BBB @ AAA", 100, T0),
        ("0000000002", "2024-01-01T00:00:00", "2023-24", 1, 30, " CCC vs. DDD ", 90, T0),
        ("0000000002", "2024-01-01T00:00:00", "2023-24", 1, 40, "DDD @ CCC", 95, T0),
        ("0000000002", "2024-01-01T00:00:00", "2023-24", 1, 40, "DDD @ CCC", 99, T1),
        ("0000000003", "JAN 03, 2024", "2023-24", 1, 10, "AAA @ CCC", 101, T0),
        ("0000000003", "JAN 03, 2024", "2023-24", 1, 30, "CCC @ AAA", 99, T0),
        ("0000000004", "2024-01-04", "2023-24", 1, 20, "BBB vs. DDD", 88, T0),
        ("0000000004", "2024-01-04", "2023-24", 1, 40, "DDD vs. BBB", 87, T0),
        ("0000000005", "2024-01-05", "2023-24", 1, 10, "AAA vs. DDD", 105, T0),
        ("0000000006", "2024-01-06", "2023-24", 1, 20, "BBB vs. CCC", 0, T0),
        ("0000000006", "2024-01-06", "2023-24", 1, 30, "CCC @ BBB", 0, T0),
        ("0000000007", "2024-01-07", "2023-24", 1, 40, "DDD vs. AAA", None, T0),
        ("0000000007", "2024-01-07", "2023-24", 1, 10, "AAA @ DDD", 97, T0),
        ("00000000008", "2024-01-08", "2023-24", 1, 10, "AAA vs. BBB", 100, T0),
        ("00000000008", "2024-01-08", "2023-24", 1, 20, "BBB @ AAA", 101, T0),
    ]
    return team_log(spark, rows)


def test_games_keep_only_paired_scored_untied(spark):
    games = {r.game_id: r for r in ingest.ingest_games(dirty_team_log(spark)).collect()}
    assert set(games) == {"0000000001", "0000000002", "00000000008"}
    g1 = games["0000000001"]
    assert (g1.home_team_id, g1.away_team_id, g1.home_pts, g1.away_pts, g1.home_win) == (10, 20, 110, 100, 1)
    assert g1.game_date == dt.date(2024, 1, 1)
    g2 = games["0000000002"]
    assert (g2.home_pts, g2.away_pts, g2.home_win) == (90, 99, 0), "the later landing wins"
    assert g2.game_date == dt.date(2024, 1, 1)
    assert games["00000000008"].home_win == 0


def test_quarantine_gives_reasons(spark):
    classified = ingest.classify_games(dirty_team_log(spark))
    q = {r.game_id: r.reason for r in ingest.quarantined_games(classified).collect()}
    assert q == {
        "0000000003": "unpaired",
        "0000000004": "unpaired",
        "0000000005": "unpaired",
        "0000000006": "tie",
        "0000000007": "missing_score",
    }
    u = {r.game_id: r.reason for r in ingest.unpaired_games(classified).collect()}
    assert u == {"0000000003": "neutral_site", "0000000004": "anomalous", "0000000005": "missing_side"}


def test_quality_report_counts(spark):
    rep = ingest.game_quality_report(ingest.classify_games(dirty_team_log(spark)), expected_games=3).first()
    assert (rep.n_games, rep.n_ties, rep.n_missing_score, rep.n_unpaired) == (3, 1, 1, 3)
    assert rep.n_repeat_rows == 2
    assert rep.short_season is False
    assert rep.ok is False


def test_parsed_month_names_are_case_blind(spark):
    rows = [
        ("0000000009", "nov 02, 2019", "2019-20", 1, 10, "AAA vs. BBB", 100, T0),
        ("0000000009", "NOV 02, 2019", "2019-20", 1, 20, "BBB @ AAA", 90, T0),
    ]
    g = ingest.ingest_games(team_log(spark, rows)).first()
    assert g.game_date == dt.date(2019, 11, 2)


def test_player_ingest_latest_row_and_nulls(spark):
    # Made-up box scores: a re-landed row, a NULL player id, NULL minutes and a name with a trailing space.
    rows = [
        ("0000000001", "2024-01-01", "2023-24", 1, 10, 7, "Ana ", 30.0, 10, 5, 2, 4.0, T0),
        ("0000000001", "2024-01-01", "2023-24", 1, 10, 7, "Ana", 31.0, 12, 5, 2, 6.0, T1),
        ("0000000001", "2024-01-01", "2023-24", 1, 10, None, "Ghost", 5.0, 0, 0, 0, None, T0),
        ("0000000001", "2024-01-01", "2023-24", 1, 20, 8, "Bo", None, 3, 1, 1, None, T0),
    ]
    log = spark.createDataFrame(rows, schemas.PLAYER_LOG)
    got = {r.player_id: r for r in ingest.ingest_players(log).collect()}
    assert sorted(got) == [7, 8]
    assert (got[7].minutes, got[7].pts, got[7].plus_minus, got[7].player_name) == (31.0, 12, 6.0, "Ana")
    assert got[8].minutes is None and got[8].plus_minus is None
    bad = ingest.quarantined_players(log).collect()
    assert [r.reason for r in bad] == ["null_player_id"]


def test_csv_reader_binds_columns_by_header_name(spark, scratch):
    from courtcast.sources.tables import read_csv

    # Made-up quote file: columns in another order, plus one the reader must ignore.
    path = f"{scratch}/quotes.csv"
    with open(path, "w") as f:
        f.write("book_name,price2,game_id,extra,price1,team_id,a_team_id,quoted_at\n")
        f.write("BookA,-120,21,x,110,1,2,2024-01-01 10:00:00\n")
    q = read_csv(spark, path, "quotes").first()
    assert q.asDict() == {
        "game_id": 21,
        "book_name": "BookA",
        "team_id": 1,
        "a_team_id": 2,
        "price1": 110.0,
        "price2": -120.0,
        "quoted_at": dt.datetime(2024, 1, 1, 10, 0),
    }
